"""Test table stores, versioned tables, the checkpoint directory and directory scans."""

import os
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from taglens.incremental.file_table import FileTable
from taglens.plans.maintenance import ingest_files
from taglens.sources import folders, hadoop, part_log
from taglens.sources.scratch import materialize, get_shared_folder
from taglens.sources.store import Store
from taglens.sources.versioned import VersionedTable, make_aggregate_merge
from tests.helpers import rows_of
from tests.odd_tables import make_file_rows, write_files

# Paths that file listings tend to skip or misparse; the contents are arbitrary.
EDGE_CASE_FILES = {
    "im1.jpg": b"",
    "_under/.im2.jpg": b"\x00\xff",
    "a b/c=d/tags1%20+[x]*.txt": b"one\r\n",
    "a b/12:30.gz": b"not compressed",
    "x/y/z/deep/café.txt": b"deep",
}


def test_failed_write_is_not_visible_and_can_be_retried(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(PySparkException):
        store.write(
            "numbers",
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stop')) id"),
        )
    assert store.finished() == {}
    with pytest.raises(FileNotFoundError):
        store.read("numbers")
    assert store.resume("numbers", lambda: spark.range(3)).count() == 3
    assert store.resume("numbers", lambda: spark.range(5)).count() == 3
    with pytest.raises(FileExistsError):
        store.write("numbers", spark.range(5))


def test_write_part_checks_only_latest_committed_part(spark, tmp_path, monkeypatch):
    store = Store(spark, str(tmp_path))
    checked_paths = []
    original_exists = hadoop.exists
    for part_id in range(3):
        store.write_part(spark.range(part_id, part_id + 1))
    # Simulate an uncommitted directory left by an interrupted write.
    (tmp_path / "part-000003").mkdir()

    def exists_spy(session, path):
        checked_paths.append(path)
        return original_exists(session, path)

    monkeypatch.setattr(hadoop, "exists", exists_spy)
    store.write_part(spark.range(3, 4))
    assert not any(
        "part-000000" in path or "part-000001" in path for path in checked_paths
    )
    store.write_part(spark.range(4, 5))
    assert rows_of(store.read_all("id long")) == [(part_id,) for part_id in range(5)]


def test_versions_merge_across_snapshots(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    merge = make_aggregate_merge(["key"], {"n": F.sum})
    table = VersionedTable(store, "key int, n bigint", merge, snapshot_every=3)
    assert table.latest_version() == -1 and table.read().isEmpty()
    for version in (0, 1, 1, 2, 3, 4):
        table.update(spark.sql(f"SELECT {version % 2} AS key, {version} AS n"), version)
    assert (tmp_path / "00000003-whole").exists()
    assert rows_of(table.read()) == [(0, 6), (1, 4)]
    assert rows_of(table.read(version=1)) == [(0, 0), (1, 1)]


def test_part_log_reads_from_compacted_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(part_log, "PARTS_PER_MERGE", 3)
    log = part_log.PartLog(Store(spark, str(tmp_path)), "id long")
    for part_id in (*range(13), 12):
        log.append(spark.range(part_id, part_id + 1), part_id)
    assert rows_of(log.read()) == [(part_id,) for part_id in range(13)]
    assert rows_of(log.read(2, 10)) == [(part_id,) for part_id in range(2, 11)]
    assert len(set(map(os.path.dirname, log.read().inputFiles()))) == 3


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scan_finds_all_files_across_multiple_passes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "SUBFOLDERS_PER_TASK", 1)
    monkeypatch.setattr(folders, "BYTES_AHEAD", 3)
    root = write_files(tmp_path / "the tree", make_file_rows(EDGE_CASE_FILES))
    assert (
        dict(rows_of(folders.scan_files(spark, root), "path", "content"))
        == EDGE_CASE_FILES
    )


def test_flat_directory_listing_paginates_and_defers_metadata_lookup(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "ENTRIES_PER_PAGE", 10)
    root = write_files(
        tmp_path, make_file_rows({f"im{n}.jpg": bytes(n) for n in range(35)})
    )
    entries_df = folders._walk(
        spark.sql("SELECT '' AS path, true AS is_folder"), root, "*", 0
    )
    assert entries_df.selectExpr("count(*)", "count(n_bytes)").first() == (35, 10)
    listing = rows_of(folders.list_files(spark, root), "n_bytes", "path")
    assert listing == [(n, f"im{n}.jpg") for n in range(35)]


def test_glob_wildcard_does_not_cross_directories(spark, tmp_path):
    root = write_files(tmp_path, make_file_rows(EDGE_CASE_FILES))
    listing_df = folders.list_files(spark, root, "*/*")
    assert rows_of(listing_df, "path", "n_bytes") == [
        ("_under/.im2.jpg", 2),
        ("a b/12:30.gz", 14),
    ]


def test_reingestion_upserts_only_new_or_modified_files(spark, tmp_path):
    root = write_files(tmp_path / "tree", make_file_rows(EDGE_CASE_FILES))
    out_dir = str(tmp_path / "out")
    table = FileTable(Store(spark, out_dir))
    initial_result = ingest_files(spark, root, out_dir).collect()
    assert ingest_files(spark, root, out_dir).collect() == initial_result
    assert table.versions.latest_version() == 0

    changed_files = {"im1.jpg": b"rewritten", "x/tags9.txt": b"new"}
    write_files(tmp_path / "tree", make_file_rows(changed_files))
    os.utime(f"{root}/im1.jpg", (2**32, 2**32))
    ingest_files(spark, root, out_dir)
    assert (
        dict(rows_of(table.versions.written_in(1), "path", "content")) == changed_files
    )
    assert (
        dict(rows_of(table.read(), "path", "content"))
        == EDGE_CASE_FILES | changed_files
    )
