"""Incremental tables are correct for any batching of changes and never redo completed work."""

import pytest

from taglens.functions.text import decode_utf8
from taglens.incremental.backlog import ClassificationBacklog
from taglens.incremental.file_table import FileTable
from taglens.incremental.predictions import PredictionTable
from taglens.incremental.tag_counts import TagCounts
from taglens.operators.uploads import keyed_images
from taglens.plans import maintenance_sql
from taglens.sources.file_sets import PackedFiles
from taglens.sources.scratch import materialize
from taglens.sources.store import Store
from taglens.sources.tables import read_table
from tests.comparing import assert_same_rows, run_sql
from tests.helpers import CountingModel, rows_of


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "out"))


@pytest.fixture
def batches(spark, odd_dir):
    """Return the change log in two halves (a delete precedes an older put), then a full replay."""
    changes = read_table(spark, odd_dir, "file_changes")
    return [
        changes.filter("change_id % 2 = 0"),
        changes.filter("change_id % 2 = 1"),
        changes,
    ]


def test_file_table_merge_is_idempotent_and_order_independent(
    spark, odd_dir, store, batches
):
    table = FileTable(store)
    images, tags = (
        read_table(spark, odd_dir, name) for name in ("image_files", "tag_files")
    )
    table.load_once(images.union(tags))
    for batch in batches:
        table.merge(batch)
    expected = run_sql(odd_dir, maintenance_sql.MERGE_FILE_CHANGES)
    assert_same_rows(table.read().select(expected.column_names), expected)
    assert table.versions.written_in(3).isEmpty()
    assert rows_of(table.invalid_changes.read_all("change_id bigint")) == [
        (11,),
        (12,),
        (13,),
    ]


def test_tag_counts_recover_after_interrupted_merge(spark, odd_dir, store, batches):
    counts = TagCounts(store)
    counts.load_once(read_table(spark, odd_dir, "tag_files"))
    # Simulate a crash after the files are written but before they are counted.
    counts.files.merge(batches[0])
    TagCounts(store).merge(batches[1])
    id_mapping = counts.renumbering().withColumn("tag", decode_utf8("tag"))
    assert_same_rows(id_mapping, run_sql(odd_dir, maintenance_sql.REFRESH_VOCABULARY))


def test_merge_scores_only_new_or_changed_content(spark, odd_dir, store, batches):
    model = CountingModel(spark, odd_dir)
    table = PredictionTable(store, model)
    table.load_once(read_table(spark, odd_dir, "image_files"))
    initial_count = model.n_scored.value
    for batch in batches:
        table.merge(batch)
    assert model.n_scored.value - initial_count == len(
        ["a/im10.jpg", "a/im2.jpg", "n/im99.jpg"]
    )
    assert_same_rows(
        table.read(), run_sql(odd_dir, maintenance_sql.REFRESH_PREDICTIONS)
    )
    corrupt_paths = [
        path for (path,) in rows_of(table.broken_images.read_all("path string"))
    ]
    assert corrupt_paths == [
        "a/im1.jpg",
        "a/im17.jpg",
        "a/im2.jpg",
        "a/im4.jpg",
        "b/im14.jpg",
    ]


@pytest.mark.parametrize("n_files", [1, 16])
def test_backlog_scores_each_image_once_across_restarts(
    spark, odd_dir, store, tmp_path, n_files
):
    model = CountingModel(spark, odd_dir)
    images = read_table(spark, odd_dir, "image_files")
    files = PackedFiles.of(images)
    interrupted = ClassificationBacklog(store, model)
    assert (
        interrupted.work_off(files, keyed_images(files.listing()), 120, max_batches=1)
        == 3
    )
    # Use dummy bytes to simulate partial output from a killed batch.
    (tmp_path / "out/classified/part-000001").mkdir()
    (tmp_path / "out/classified/part-000001/part-0.parquet").write_bytes(
        b"PAR1 cut off"
    )

    repartitioned = Store(spark, str(tmp_path)).write(
        "images", images.repartition(n_files)
    )
    backlog = ClassificationBacklog(store, model)
    files = PackedFiles.of(repartitioned)
    assert (
        backlog.work_off(files, keyed_images(files.listing()), bytes_per_batch=150) == 0
    )
    backlog.quarantine_broken()
    expected = run_sql(odd_dir, maintenance_sql.RESUME_CLASSIFICATION)
    assert_same_rows(backlog.predictions(), expected)
    assert model.n_scored.value == len(expected["path"].unique())
    assert backlog.quarantine.read_all("path string").count() == 4


def test_batch_respects_max_bytes_and_scans_only_its_own_files(spark, store):
    df = spark.range(0, 600, 1, 6).selectExpr(
        "string(id) path", "10L n_bytes", "'' content"
    )
    files = PackedFiles.of(store.write("files", df))
    selected = materialize(files.listing().filter("path % 2 = 0"))
    batches = [
        read_batch() for read_batch in files.in_batches(selected, max_bytes=1_200)
    ]
    assert [len(batch.collect()) for batch in batches] == [100, 100, 100]
    for batch in batches:
        plan = batch._jdf.queryExecution().executedPlan().executedPlan().plan()
        assert plan.collectLeaves().head().metrics().apply("numFiles").value() == 2
