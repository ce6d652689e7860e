"""Compact many small files into one table and keep it in sync with the source directory tree."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import length, md5

from taglens.functions.files import parse_item_id, file_kind
from taglens.incremental.quarantine import append_to_quarantine
from taglens.operators.changes import (
    as_initial_versions,
    invalid_changes,
    latest_changes,
    filter_newer_versions,
    recency,
)
from taglens.sources.file_sets import PackedFiles
from taglens.sources.folders import list_files, read_files
from taglens.sources.path_table import PathTable
from taglens.sources.scratch import materialize
from taglens.sources.store import Store

SCHEMA = """
    path string, kind string, item_id string, modified_at timestamp, change_id bigint,
    is_deleted boolean, n_bytes bigint, content_md5 string, content binary"""


class FileTable:
    """Stores the latest version of each path. Updates write only the changed files.

    A deleted path keeps a tombstone row so that an older write cannot restore it.
    """

    def __init__(self, store: Store):
        self.versions = PathTable(
            store.child("files"), SCHEMA, recency, "coalesce(n_bytes, 0)"
        )
        self.invalid_changes = store.child("invalid_changes")

    def _write(self, df: DataFrame) -> None:
        metadata_columns = {
            "kind": file_kind("path"),
            "item_id": parse_item_id("path"),
            "n_bytes": length("content").cast("bigint"),
            "content_md5": md5("content"),
        }
        self.versions.update(df.withColumns(metadata_columns))

    def is_loaded(self) -> bool:
        """Return whether the table has an initial version."""
        return self.versions.has_version(0)

    def read(self, version: int | None = None) -> DataFrame:
        """Return the non-deleted files as of `version`, which defaults to the latest."""
        return self.versions.read(version).filter("NOT is_deleted").drop("is_deleted")

    def file_set(self, version: int) -> PackedFiles:
        """Return the files at `version` as a file set that jobs can read selectively."""
        files = self.versions.files(version)
        return PackedFiles(files.current.filter("NOT is_deleted"), files.stored)

    def load_once(self, files: DataFrame) -> None:
        """Initialize the table from (path, modified_at, content) rows, unless already loaded."""
        if not self.is_loaded():
            self._write(as_initial_versions(files))

    def load_tree(self, root: str, pattern: str = "**") -> None:
        """Upsert new or modified files under `root`, without opening unchanged files."""
        listing = as_initial_versions(
            list_files(self.versions.store.spark, root, pattern)
        )
        if self.is_loaded():
            listing = materialize(filter_newer_versions(listing, self.versions.read()))
            if listing.isEmpty():
                return
        self._write(read_files(listing, root))

    def merge(self, changes: DataFrame) -> None:
        """Apply a change log batch and quarantine its invalid rows."""
        append_to_quarantine(
            self.invalid_changes, invalid_changes(changes), "change_id"
        )
        self._write(
            filter_newer_versions(latest_changes(changes), self.versions.read())
        )
