"""Test the study pipeline from raw files: a hand-computed example, restarts and early failures."""

import os

import pytest
from pyspark.errors import AnalysisException

from taglens.operators.class_names import UnnamedClassError
from taglens.plans import maintenance, maintenance_sql, uploads, uploads_sql
from taglens.plans.study import Study
from taglens.sources.store import Store
from tests.comparing import assert_same_rows, run_sql
from tests.helpers import CountingModel, PercentModel, rows_of
from tests.odd_tables import (
    make_file_rows,
    make_fake_jpeg,
    make_edge_case_tables,
    write_files,
    write_tables,
)


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    percents = {1: [70, 20, 6, 4], 2: [50, 10, 30, 10], 6: [10, 60, 15, 15]}
    images = {
        f"im{n}.jpg": make_fake_jpeg(bytes(percents.get(n, [])))
        for n in (1, 2, 4, 5, 6, 7)
    }
    contents = [
        b"sky\r\nred\r\n",
        b"sky\r\nsea\r\nred\r\n",
        b"sky\r\n",
        b"zoo\r\n",
        b"",
        b"sea\r\n",
    ]
    tags = {f"tags{n}.txt": content for n, content in enumerate(contents, start=1)}
    data_dir = write_tables(
        tmp_path_factory.mktemp("example"),
        image_files=make_file_rows(images),
        tag_files=make_file_rows(tags),
    )
    settings = {"vocab_size": 3, "top_k": 2, "min_support": 1, "targets": None}
    return Study(spark, data_dir, classifier=PercentModel(), **settings)


def test_vocabulary_includes_tag_files_without_matching_image(example):
    expected = [(0, "sky", 3), (1, "red", 2), (2, "sea", 2)]
    assert rows_of(example.vocabulary, "tag_id", "tag", "n") == expected


def test_index_preserves_tag_order_and_untagged_photos(example):
    expected = [("1", [0, 1]), ("2", [0, 2, 1]), ("4", []), ("5", []), ("6", [2])]
    assert rows_of(example.index, "item_id", "tag_ids") == expected


def test_score_ties_prefer_higher_class_id(example):
    expected = [
        ("1", 1, 0),
        ("1", 2, 1),
        ("2", 1, 0),
        ("2", 2, 2),
        ("6", 1, 1),
        ("6", 2, 3),
    ]
    assert rows_of(example.predictions, "item_id", "rank", "class_id") == expected


def test_thresholds_are_exclusive(example):
    by_class = rows_of(example.tags_by_class, "class_id", "tag_id", "score")
    assert by_class == [(0, 0, 0.7), (0, 1, 0.7)]
    shared_scores = [(0, 0.5), (0, 0.7), (2, 0.3)]
    scores_by_tag = {
        0: shared_scores,
        1: shared_scores,
        2: [(0, 0.5), (1, 0.6), (2, 0.3)],
    }
    expected = [
        (tag_id, *entry)
        for tag_id, entries in scores_by_tag.items()
        for entry in entries
    ]
    assert rows_of(example.classes_by_tag, "tag_id", "class_id", "score") == expected


def test_trains_all_frequent_classes_when_targets_is_none(example):
    assert rows_of(example.target_list, "class_id", "place", "n") == [
        (0, 0, 2),
        (1, 1, 2),
    ]
    report = rows_of(example.report, "class_id", "n_observations", "n_positive")
    assert report == [(0, 6, 2), (1, 6, 2)]


def test_interrupted_run_resumes_and_scores_each_image_once(spark, odd_dir, tmp_path):
    model = CountingModel(spark, odd_dir)
    partial_study = Study(spark, odd_dir, str(tmp_path), classifier=model)
    assert (
        not partial_study.index.isEmpty()
        and not partial_study.classified_images.isEmpty()
    )
    # Simulate a truncated file left by an interrupted write; the contents are arbitrary.
    (tmp_path / "predictions").mkdir()
    (tmp_path / "predictions" / "part-0.parquet").write_bytes(b"PAR1 cut off")

    counts_df = uploads.full_study_run(spark, odd_dir, str(tmp_path), classifier=model)
    assert_same_rows(counts_df, run_sql(odd_dir, uploads_sql.FULL_STUDY_RUN))
    eligible_images_sql = f"""
        WITH {uploads_sql.UPLOADS}
        SELECT DISTINCT image_path FROM photos WHERE is_sound AND len(tag_ids) > 0"""
    assert model.n_scored.value == run_sql(odd_dir, eligible_images_sql).num_rows

    output_paths = sorted(tmp_path.rglob("*"))
    rerun_df = uploads.full_study_run(spark, odd_dir, str(tmp_path), classifier=model)
    assert_same_rows(rerun_df, counts_df)
    assert sorted(tmp_path.rglob("*")) == output_paths


def test_reusing_output_dir_rejects_different_settings_or_model(
    spark, odd_dir, tmp_path
):
    assert not Study(spark, odd_dir, str(tmp_path)).classified_images.isEmpty()
    with pytest.raises(ValueError, match="other settings"):
        uploads.tag_vocabulary(spark, odd_dir, str(tmp_path), vocab_size=5)
    with pytest.raises(ValueError, match="other settings"):
        uploads.full_study_run(spark, odd_dir, str(tmp_path), classifier=PercentModel())


def test_missing_label_file_or_model_fails_fast(spark, odd_dir, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        uploads.full_study_run(
            spark, odd_dir, f"{tmp_path}/a", synset_file=f"{tmp_path}/none.txt"
        )
    with pytest.raises(ValueError, match="model"):
        uploads.full_study_run(spark, write_tables(tmp_path / "empty"), f"{tmp_path}/b")
    assert not list(tmp_path.rglob("_SUCCESS"))


def test_unnamed_uids_are_reported_or_raise_in_strict_mode(spark, odd_dir, tmp_path):
    uploads.class_name_lookup(spark, odd_dir, str(tmp_path))
    unnamed_df = Store(spark, str(tmp_path)).read("unnamed_classes")
    assert rows_of(unnamed_df, "class_id", "uid") == [(5, "n5"), (12, "n8")]
    with pytest.raises(UnnamedClassError, match="n5"):
        uploads.class_name_lookup(spark, odd_dir, strict_names=True)


def test_raw_files_and_tables_produce_same_results(spark, odd_dir, tmp_path):
    tables = make_edge_case_tables()
    root = write_files(tmp_path, tables["image_files"] + tables["tag_files"])
    for name in ("synset_lines", "class_map_lines"):
        text = "\r\n".join(line for _, line in sorted(tables[name]))
        (tmp_path / name).write_bytes(text.encode())
    options = {
        "image_pattern": "**/im*.jpg",
        "tag_pattern": "[tu]/tags*",
        "synset_file": f"{root}/synset_lines",
        "class_map_file": f"{root}/class_map_lines",
    }
    index_df = uploads.photo_index(spark, root, **options)
    assert_same_rows(index_df, run_sql(odd_dir, uploads_sql.PHOTO_INDEX))
    class_names_df = uploads.class_name_lookup(spark, root, **options)
    assert_same_rows(class_names_df, run_sql(odd_dir, uploads_sql.CLASS_NAME_LOOKUP))


def test_untagged_image_is_never_opened(spark, tmp_path):
    files = {
        "im1.jpg": make_fake_jpeg(b"\x01\x02"),
        "im2.jpg": make_fake_jpeg(b"\x02\x01"),
        "tags1.txt": b"sky",
    }
    root = write_files(tmp_path, make_file_rows(files))
    study = Study(
        spark, root, image_pattern="im*", tag_pattern="tags*", classifier=PercentModel()
    )
    assert study.image_files.listing().count() == 2
    (tmp_path / "im2.jpg").unlink()
    assert rows_of(study.classified_images, "image_path", "top.class_id") == [
        ("im1.jpg", [1, 0])
    ]
    assert rows_of(study.index, "content") == [(files["im1.jpg"],)]


def test_study_on_updated_file_table_matches_full_recompute(spark, odd_dir, tmp_path):
    tables = make_edge_case_tables()
    files = tables["image_files"] + tables["tag_files"]
    root = write_files(tmp_path / "tree", files)
    out_dir = str(tmp_path / "out")
    for path, modified_at, _, _ in files:
        os.utime(f"{root}/{path}", (0, modified_at.timestamp()))
    assert not maintenance.study_file_tree(spark, odd_dir, root, out_dir).isEmpty()

    counts_df = uploads.full_study_run(
        spark, odd_dir, f"{out_dir}/study", file_table=f"{out_dir}/file_table"
    )
    recompute_sql = f"""
        WITH loaded AS (FROM main.image_files UNION ALL FROM main.tag_files),
        image_files AS ({maintenance_sql.apply_changes_sql("loaded")}), tag_files AS (FROM image_files)
        FROM ({uploads_sql.FULL_STUDY_RUN})"""
    assert_same_rows(counts_df, run_sql(odd_dir, recompute_sql))
