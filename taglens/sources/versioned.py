"""Versioned tables that support incremental updates without a full rewrite."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from taglens.sources.store import Store

# Merges subsequent updates into a snapshot.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# Version directory suffixes. A version's snapshot sorts after its update by name.
UPDATE = "update"
SNAPSHOT = "whole"


def make_aggregate_merge(
    keys: Sequence[str], aggregates: Mapping[str, Callable[[str], Column]]
) -> MergeFunction:
    """Build a function that merges partial aggregates by key, with one aggregate per column."""

    def merge(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
        agg_exprs = [
            agg_func(name).alias(name) for name, agg_func in aggregates.items()
        ]
        return snapshot.unionByName(updates).groupBy(*keys).agg(*agg_exprs)

    return merge


def version_folder_name(version: int, kind: str) -> str:
    """Return the directory name for a version's update or snapshot."""
    return f"{version:08d}-{kind}"


class VersionLog(ABC):
    """A log of versioned updates. Each update is atomic and writes only its own rows."""

    def __init__(self, store: Store, schema: str):
        self.store = store
        self.schema = schema

    def _folders(self, version: int | None) -> Iterator[tuple[int, str, str]]:
        """Yield (version, kind, path) for committed directories up to `version`, newest first."""
        for name, path in self.store.each_finished():
            dir_version, kind = name.split("-")
            if version is None or int(dir_version) <= version:
                yield int(dir_version), kind, path

    def _scan(self, paths: Sequence[str], *extra_columns: Column) -> DataFrame:
        return (
            self.store.spark.read.schema(self.schema)
            .parquet(*paths)
            .select("*", *extra_columns)
        )

    @abstractmethod
    def _tidy(self, version: int) -> None:
        """Compact the table as needed after writing a version, to keep reads fast."""

    def latest_version(self) -> int:
        """Return the latest version number, or -1 if nothing has been committed."""
        return next((version for version, _, _ in self._folders(None)), -1)

    def has_version(self, version: int) -> bool:
        """Return whether the table is at or past `version`."""
        return version <= self.latest_version()

    def written_in(self, version: int) -> DataFrame:
        """Read the rows written by a single update."""
        return self._scan([self.store.find(version_folder_name(version, UPDATE))])

    def update(self, df: DataFrame, version: int | None = None) -> None:
        """Commit a version with at most one row per key. Replaying a version is a no-op."""
        latest = self.latest_version()
        version = latest + 1 if version is None else version
        if version > latest:
            self.store.write(
                version_folder_name(version, UPDATE),
                df.to(StructType.fromDDL(self.schema)),
            )
            self._tidy(version)


class VersionedTable(VersionLog):
    """A merge-on-read table of running aggregates.

    A snapshot is written every `snapshot_every` updates, and reads start from that snapshot.
    Old versions stay readable until the directories preceding the latest snapshot are deleted.
    """

    def __init__(
        self, store: Store, schema: str, merge: MergeFunction, snapshot_every: int = 32
    ):
        super().__init__(store, schema)
        self.merge = merge
        self.snapshot_every = snapshot_every

    def _chain(self, version: int | None) -> list[str]:
        """Return the paths of the latest snapshot (initially the first update) and later updates."""
        paths = []
        for _, kind, path in self._folders(version):
            paths.insert(0, path)
            if kind == SNAPSHOT:
                break
        return paths

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version`, defaulting to the latest."""
        paths = self._chain(version)
        snapshot = self._scan(paths[:1])
        return self.merge(snapshot, self._scan(paths[1:])) if paths[1:] else snapshot

    def _tidy(self, version: int) -> None:
        if len(self._chain(version)) > self.snapshot_every:
            self.store.write(version_folder_name(version, SNAPSHOT), self.read(version))
