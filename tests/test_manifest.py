"""Tests for directory manifests and restarts after input changes. All files are synthetic."""

import os

import pyarrow.parquet as pq
import pytest

from taglens.models.forest import studies
from taglens.plans.forests import score_with_stored_forests
from taglens.plans.maintenance import detect_file_changes, write_manifest
from taglens.plans.study import Study
from taglens.sources.manifest import InputChangedError
from tests.comparing import assert_same_rows
from tests.helpers import rows_of
from tests.odd_tables import (
    make_arrow_table,
    make_file_rows,
    make_edge_case_tables,
    write_files,
    write_tables,
)

FILES = {
    "tags1.txt": b"sky",
    "a/tags2.txt": b"sea",
    "a/_empty": b"",
    "same": b"x",
    "old": b"moved",
}


def rewrite_preserving_stat(path, content):
    """Overwrite a file with content of the same length and restore its timestamps."""
    original_stat = path.stat()
    path.write_bytes(content)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@pytest.mark.parametrize("trust_stamps", [False, True])
def test_detects_added_removed_and_rewritten_files(spark, tmp_path, trust_stamps):
    tree = tmp_path / "tree"
    manifest_dir = str(tmp_path / "manifest")
    root = write_files(tree, make_file_rows(FILES))
    assert "content" not in write_manifest(spark, root, manifest_dir).columns
    assert detect_file_changes(
        spark, root, manifest_dir, trust_stamps=trust_stamps
    ).isEmpty()

    (tree / "a/_empty").unlink()
    (tree / "old").rename(tree / "a/new")
    (tree / "tags1.txt").write_bytes(b"ski")
    (tree / "same").write_bytes(b"x")
    rewrite_preserving_stat(tree / "a/tags2.txt", b"see")
    changes = detect_file_changes(spark, root, manifest_dir, trust_stamps=trust_stamps)
    expected = {
        "a/_empty": "removed",
        "a/new": "added",
        "old": "removed",
        "tags1.txt": "rewritten",
    }
    expected |= {} if trust_stamps else {"a/tags2.txt": "rewritten"}
    assert dict(rows_of(changes, "path", "change")) == expected
    digests = {row.path: (row.old_md5, row.new_md5) for row in changes.collect()}
    assert digests["old"] == digests["a/new"][::-1] and digests["old"][1] is None


@pytest.mark.parametrize("change", ["added", "removed", "rewritten"])
def test_resumed_study_rejects_changed_input(spark, tmp_path, change):
    root = write_files(tmp_path / "tree", make_file_rows(FILES))
    out_dir = str(tmp_path / "out")
    assert Study(spark, root, out_dir, tag_pattern="**/tags*").vocabulary.count() == 2
    (tmp_path / "tree/not an input").write_bytes(b"")
    assert Study(spark, root, out_dir, tag_pattern="**/tags*").vocabulary.count() == 2
    name = "tags9.txt" if change == "added" else "tags1.txt"
    (tmp_path / "tree" / name).write_bytes(b"red")
    if change == "removed":
        (tmp_path / "tree" / name).unlink()
    with pytest.raises(InputChangedError, match=f"{name} was {change}"):
        Study(spark, root, out_dir, tag_pattern="**/tags*")


def test_verify_bytes_compares_content_and_ignores_timestamps(spark, tmp_path):
    root = write_files(tmp_path / "tree", make_file_rows(FILES))
    out_dir = str(tmp_path / "out")
    options = {"tag_pattern": "**/tags*", "verify_bytes": True}
    assert Study(spark, root, out_dir, **options).vocabulary.count() == 2
    os.utime(tmp_path / "tree/tags1.txt", (0, 0))
    assert Study(spark, root, out_dir, **options).encoded_tags.count() == 2
    rewrite_preserving_stat(tmp_path / "tree/a/tags2.txt", b"see")
    with pytest.raises(InputChangedError, match="a/tags2.txt was rewritten"):
        Study(spark, root, out_dir, **options)


def test_scoring_resumes_without_retraining_unless_input_changes(
    spark, tmp_path, monkeypatch
):
    tables = make_edge_case_tables()
    data_dir = write_tables(tmp_path / "data", **tables)
    out_dir = str(tmp_path / "out")
    votes = score_with_stored_forests(spark, data_dir, out_dir).toArrow()
    monkeypatch.setattr(studies, "train_forests", None)
    assert_same_rows(score_with_stored_forests(spark, data_dir, out_dir), votes)
    for name in ("tag_files", "image_files", "photo_scores"):
        pq.write_table(
            make_arrow_table(name, tables[name][1:]), f"{data_dir}/{name}.parquet"
        )
        with pytest.raises(InputChangedError, match=name):
            score_with_stored_forests(spark, data_dir, out_dir)
