"""Test Hadoop-only file systems: paginated listings, ViewFS mount tables and concurrent reads."""

from collections import Counter
from pathlib import Path

import pytest

from taglens import jvm
from taglens.plans.study import Study
from taglens.sources import folders
from tests.helpers import PercentModel, rows_of
from tests.odd_tables import make_file_rows, make_fake_jpeg, write_files
from tests.test_storage import EDGE_CASE_FILES


@pytest.fixture(scope="module")
def paged_store(spark):
    """Create the `paged` file system, which tasks in this JVM then resolve from Hadoop's cache."""
    jvm.add_source(
        spark, "PagedStore", Path(__file__).with_name("PagedStore.java").read_text()
    )
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = hadoop.conf.Configuration()
    hadoop_conf.setClassLoader(spark._jsparkSession.artifactManager().classloader())
    hadoop_conf.set("fs.paged.impl", "tests.PagedStore")
    return hadoop.fs.FileSystem.get(spark._jvm.java.net.URI("paged:///"), hadoop_conf)


@pytest.fixture
def openings(paged_store):
    """Return a function that drains the file-open log as (concurrent opens, file name) pairs."""
    paged_store.takeLog()

    def drain_log():
        entries = (line.split(" ", 1) for line in paged_store.takeLog().splitlines())
        return [(int(n_concurrent), name) for n_concurrent, name in entries]

    return drain_log


def test_flat_directory_listing_is_streamed_not_materialized(
    spark, tmp_path, paged_store
):
    root_df = spark.sql("SELECT '' AS path, true AS is_folder")
    entries_df = folders._walk(
        root_df, f"paged:{tmp_path}/endless", "im*00000", allowance=0
    )
    assert [row.n_bytes for row in entries_df.take(3)] == [100_000, 200_000, 300_000]


def test_session_mount_table_resolves_to_paginated_listings(
    spark, tmp_path, configure, openings
):
    remote_dir = write_files(tmp_path / "remote", make_file_rows(EDGE_CASE_FILES))
    local_dir = write_files(tmp_path / "local", make_file_rows({"_a/b.txt": b"near"}))
    configure("fs.viewfs.enable.inner.cache", "false")
    configure("fs.viewfs.mounttable.photos.link./data/far", f"paged://{remote_dir}")
    configure("fs.viewfs.mounttable.photos.link./data/near", f"file://{local_dir}")
    actual = dict(
        rows_of(folders.scan_files(spark, "viewfs://photos/data"), "path", "content")
    )
    remote_files = {f"far/{path}": content for path, content in EDGE_CASE_FILES.items()}
    assert actual == {**remote_files, "near/_a/b.txt": b"near"}
    assert len(openings()) == len(remote_files)


@pytest.mark.parametrize(("bytes_ahead", "at_once"), [(2**20, 6), (250, 3), (1, 1)])
def test_concurrent_reads_respect_file_and_byte_limits(
    spark, tmp_path, monkeypatch, openings, bytes_ahead, at_once
):
    monkeypatch.setattr(folders, "FILES_AT_ONCE", 6)
    monkeypatch.setattr(folders, "BYTES_AHEAD", bytes_ahead)
    files = {f"tags{n}.txt": bytes([n]) * 100 for n in range(24)}
    root = f"paged:{write_files(tmp_path, make_file_rows(files))}"
    listing_df = folders.list_files(spark, root)
    monkeypatch.setattr(type(listing_df), "repartition", lambda df, *_: df.coalesce(1))
    assert (
        dict(rows_of(folders.read_files(listing_df, root), "path", "content")) == files
    )
    assert max(n_concurrent for n_concurrent, _ in openings()) == at_once


def test_study_opens_each_tag_file_and_tagged_image_once(spark, tmp_path, openings):
    files = {f"tags{n}.txt": b"sky\nsea" for n in range(20)}
    files |= {f"im{n}.jpg": make_fake_jpeg(b"\x01\x02") for n in range(10)}
    root = write_files(
        tmp_path, make_file_rows({**files, "im77.jpg": make_fake_jpeg(b"\x01\x02")})
    )
    patterns = {"image_pattern": "im*.jpg", "tag_pattern": "tags*.txt"}
    study = Study(spark, f"paged:{root}", classifier=PercentModel(), **patterns)
    assert study.classified_images.count() == 10
    assert Counter(name for _, name in openings()) == dict.fromkeys(files, 1)


def test_read_fails_if_file_is_deleted_after_listing(spark, tmp_path):
    root = write_files(tmp_path, make_file_rows({"a.txt": b"a", "b.txt": b"b"}))
    (tmp_path / "dangling").symlink_to(tmp_path / "nowhere")
    listing_df = folders.list_files(spark, root)
    assert rows_of(listing_df, "path") == [("a.txt",), ("b.txt",)]
    (tmp_path / "b.txt").unlink()
    with pytest.raises(Exception, match="Cannot read b.txt"):
        folders.read_files(listing_df, root).collect()
