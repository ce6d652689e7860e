"""A merge-on-read table with one current row per path and file-level compaction."""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number, struct

from taglens.defaults import BYTES_PER_BATCH
from taglens.sources.file_sets import PackedFiles, stored_in
from taglens.sources.folders import list_files
from taglens.sources.scratch import (
    broadcast_if_small,
    create_literal_df,
    materialize,
    release,
)
from taglens.sources.store import Store
from taglens.sources.versioned import UPDATE, VersionLog, version_folder_name

# Folder types written by compaction: the rewritten rows and the list of active data files.
COMPACTED = "compacted"
MANIFEST = "manifest"

# Target size of compacted files, and the estimated overhead per row.
FILE_BYTES = 128 * 2**20
ROW_BYTES = 100

# Merge small files once a size tier has this many, so each row is rewritten once per tier.
FILES_PER_MERGE = 8


def select_files_to_compact(sizes: Mapping[str, tuple[int, int]]) -> set[str]:
    """Select stale files and full tiers of small files, given (live, stale) bytes per file.

    Rewriting a file that is at least half stale costs no more than the updates that made it stale.
    """
    stale_files = {
        name
        for name, (live_bytes, stale_bytes) in sizes.items()
        if stale_bytes >= live_bytes
    }
    tiers = defaultdict(set)
    for name, (live_bytes, _) in sizes.items():
        if name not in stale_files and live_bytes < FILE_BYTES / FILES_PER_MERGE:
            tiers[int(math.log(live_bytes, FILES_PER_MERGE))].add(name)
    return stale_files.union(
        *(tier for tier in tiers.values() if len(tier) >= FILES_PER_MERGE)
    )


def _get_relative_path(data_file: str) -> str:
    return "/".join(data_file.split("/")[-2:])


class PathTable(VersionLog):
    """A versioned log of upserts. For each `path`, the row with the highest `recency` is current.

    Superseded rows are identified from the narrow columns alone. Every `compact_every` updates, the
    files from `select_files_to_compact` are rewritten, and a manifest lists both the new and the
    unchanged files. Write volume therefore scales with the changed data rather than the table size.
    `n_bytes` is a SQL expression for a row's payload size.
    """

    def __init__(
        self,
        store: Store,
        schema: str,
        recency: Callable[[], Column],
        n_bytes: str = "0",
        compact_every: int = 32,
    ):
        super().__init__(store, schema)
        self.recency = recency
        self.n_bytes = n_bytes
        self.compact_every = compact_every

    def _parts(self, version: int | None) -> tuple[str | None, list[str]]:
        """Return the folders of the latest manifest, if any, and of the updates after it."""
        updates = {}
        for folder_version, kind, path in self._folders(version):
            if kind == MANIFEST:
                return path, [updates[v] for v in updates if v > folder_version]
            if kind == UPDATE:
                updates[folder_version] = path
        return None, [*updates.values()]

    def _sources(self, version: int | None) -> list[str]:
        manifest, updates = self._parts(version)
        manifest_rows = (
            self.store.spark.read.parquet(manifest).collect() if manifest else []
        )
        return [self.store.path(row.file) for row in manifest_rows] + updates

    def _judged(self, stored: DataFrame) -> DataFrame:
        """Flag the latest row per path, returning (path, stored_in, n_bytes, is_current).

        Each window partition has at most one row per update.
        """
        window = Window.partitionBy("path").orderBy(
            self.recency().desc(), desc("stored_in")
        )
        n_bytes = expr(f"bigint({self.n_bytes}) + {ROW_BYTES} AS n_bytes")
        is_current = (row_number().over(window) == 1).alias("is_current")
        return stored.select("path", "stored_in", n_bytes, is_current)

    def files(self, version: int | None = None) -> PackedFiles:
        """Return a version of the table as `PackedFiles` for reading in batches."""
        sources = self._sources(version)
        stored = self._scan(sources, stored_in())
        if not sources[1:]:
            return PackedFiles(stored, stored)
        superseded = (
            self._judged(stored).filter("NOT is_current").select("path", "stored_in")
        )
        current = stored.join(
            broadcast_if_small(superseded), superseded.columns, "left_anti"
        )
        return PackedFiles(current, stored)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version`, or the latest version by default."""
        return self.files(version).current.drop("stored_in")

    def _tidy(self, version: int) -> None:
        if len(self._parts(version)[1]) > self.compact_every:
            self.compact()

    def compact(self) -> None:
        """Compact eligible files. The result is visible to readers only once it is complete."""
        version = self.latest_version()
        spark = self.store.spark
        if not self._parts(version)[1]:
            return
        stored = self._scan(self._sources(version), stored_in())
        flagged = materialize(self._judged(stored))
        sums = (
            expr(f"sum(if({negation} is_current, n_bytes, 0))")
            for negation in ("", "NOT")
        )
        # Safe to collect: one row per data file, and Spark already lists those on the driver.
        sizes = {
            name: totals
            for name, *totals in flagged.groupBy("stored_in").agg(*sums).collect()
        }
        selected = select_files_to_compact(sizes)
        paths = create_literal_df(
            spark, ({"stored_in": path} for path in selected), "stored_in string"
        )
        live_rows = flagged.filter("is_current").join(paths, "stored_in", "left_semi")
        full_rows = stored.select(
            "path", "stored_in", struct(*stored.columns[:-1]).alias("row")
        )
        batches = PackedFiles(live_rows, full_rows).in_batches(
            live_rows, BYTES_PER_BATCH
        )
        n_files = math.ceil(sum(sizes[path][0] for path in selected) / FILE_BYTES)
        parts = (
            read().select("row.*").coalesce(-(-n_files // len(batches)))
            for read in batches
        )
        active_files, name = sorted(sizes.keys() - selected), version_folder_name(
            version, COMPACTED
        )
        if batches:
            active_files += self.store.resume_batches(
                name, parts, self.schema
            ).inputFiles()
        manifest = create_literal_df(
            spark,
            ({"file": _get_relative_path(path)} for path in active_files),
            "file string",
        )
        self.store.write(version_folder_name(version, MANIFEST), manifest.coalesce(1))
        release(flagged)

    def obsolete_files(self) -> DataFrame:
        """List the data files under the table's folder that only earlier versions reference.

        Nothing is deleted, because retention of old versions is up to the table's owner.
        """
        spark = self.store.spark
        stored = self._scan(self._sources(None))
        active_files = (
            {"path": _get_relative_path(path)} for path in stored.inputFiles()
        )
        is_data_file = col("path").rlike(f"^[0-9]+-({UPDATE}|{COMPACTED})")
        data_files = list_files(spark, self.store.folder, "*/*.parquet").filter(
            is_data_file
        )
        return data_files.join(
            create_literal_df(spark, active_files, "path string"), "path", "left_anti"
        )
