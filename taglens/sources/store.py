"""A job's output directory: named, write-once Parquet tables."""

import hashlib
import itertools
import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from taglens.sources import hadoop
from taglens.sources.scratch import create_literal_df, new_shared_path

SUCCESS_MARKER = "_SUCCESS"
RETRY_SUFFIX = ".retry-"
PART_PREFIX = "part-"
# Batch directories use Hive-style partition names so that any Parquet reader can load the table.
BATCH_PREFIX = "batch="


def _format_numbered_name(prefix: str, index: int) -> str:
    return f"{prefix}{index:06d}"


class Store:
    """A directory of Parquet tables that only exposes committed tables to readers.

    A table is committed once Spark has written its success marker next to the data. Partial output
    from an interrupted write is left in place, and the next attempt goes to `<name>.retry-1`.
    Nothing is renamed or deleted, so this is as safe on an object store as on HDFS. Concurrent
    writers to the same directory are not supported.

    If `folder` is omitted, a new directory under the cluster's shared directory is used.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_shared_path(spark, "output")
        )

    def child(self, name: str) -> Self:
        """Return a store rooted at the given subdirectory."""
        return type(self)(self.spark, self.path(name))

    def path(self, name: str) -> str:
        """Return the path of an entry in this directory."""
        return f"{self.folder}/{name}"

    def each_finished(
        self, name_filter: Callable[[str], bool] = bool
    ) -> Iterator[tuple[str, str]]:
        """Lazily yield (name, path) for each matching committed table, in descending name order."""
        for entry in reversed(hadoop.list_names(self.spark, self.folder)):
            name = entry.partition(RETRY_SUFFIX)[0]
            path = self.path(entry)
            is_candidate = not name.startswith("_") and name_filter(name)
            if is_candidate and hadoop.exists(self.spark, f"{path}/{SUCCESS_MARKER}"):
                yield name, path

    def finished(self) -> dict[str, str]:
        """Return a mapping of committed table names to their paths."""
        return dict(self.each_finished())

    def find(self, name: str) -> str | None:
        """Return the path of a table, or None if it is not committed."""
        return dict(self.each_finished(lambda table_name: table_name == name)).get(name)

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a committed table. An empty partitioned table requires an explicit `schema`."""
        if not (path := self.find(name)):
            raise FileNotFoundError(f"{self.folder} holds no finished table {name!r}")
        is_batched = hadoop.exists(
            self.spark, f"{path}/{_format_numbered_name(BATCH_PREFIX, 0)}"
        )
        paths = (
            type(self)(self.spark, path).numbered(BATCH_PREFIX)
            if is_batched
            else [path]
        )
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            *paths
        )

    def numbered(self, prefix: str) -> list[str]:
        """Return the paths of committed tables whose names start with `prefix`."""
        return [
            path for _, path in self.each_finished(lambda name: name.startswith(prefix))
        ]

    def read_all(self, schema: StructType | str) -> DataFrame:
        """Read all committed tables together, for a store that holds the parts of one table."""
        return self.spark.read.schema(schema).parquet(*self.finished().values())

    def _next_attempt(self, name: str) -> str:
        if self.find(name):
            raise FileExistsError(f"{self.folder} already holds the table {name!r}")
        retry_names = (
            f"{name}{RETRY_SUFFIX}{attempt}" for attempt in itertools.count(1)
        )
        paths = map(self.path, itertools.chain([name], retry_names))
        return next(path for path in paths if not hadoop.exists(self.spark, path))

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: tuple[str, ...] = (),
        rows_per_file: int | None = None,
    ) -> DataFrame:
        """Write a new table and return a DataFrame backed by the written files."""
        path = self._next_attempt(name)
        writer = rows.write.option(hadoop.MARKER_OPTION, "true").partitionBy(
            *partition_by
        )
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        writer.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def resume_batches(
        self, name: str, batches: Iterable[DataFrame], schema: str
    ) -> DataFrame:
        """Write a table with one Spark job per batch, committing only after the last batch.

        If a previous run committed the table, it is returned without iterating over `batches`.
        """
        if not self.find(name):
            path = self._next_attempt(name)
            target_schema = StructType.fromDDL(schema)
            for batch in batches:
                batch.to(target_schema).write.option(
                    hadoop.MARKER_OPTION, "false"
                ).parquet(path, "append")
            if not hadoop.exists(self.spark, path):
                return self.write(name, create_literal_df(self.spark, [], schema))
            hadoop.write_text(self.spark, f"{path}/{SUCCESS_MARKER}", "")
        return self.read(name, schema)

    def resume_by_batch(
        self,
        name: str,
        get_remaining_batches: Callable[[DataFrame | None], Iterable[DataFrame]],
        schema: str,
    ) -> DataFrame:
        """Write a table, committing each batch separately so an interruption loses at most one.

        `get_remaining_batches` receives the rows committed by previous runs, or None if there are
        none, and returns the batches still to be written.
        """
        if not self.find(name):
            batch_store = self.child(name)
            target_schema = StructType.fromDDL(schema)
            committed_paths = batch_store.numbered(BATCH_PREFIX)
            committed_df = (
                self.spark.read.schema(target_schema).parquet(*committed_paths)
                if committed_paths
                else None
            )
            for batch_id, batch in enumerate(
                get_remaining_batches(committed_df), start=len(committed_paths)
            ):
                batch_store.write(
                    _format_numbered_name(BATCH_PREFIX, batch_id),
                    batch.to(target_schema),
                )
            if not batch_store.find(
                first_batch_name := _format_numbered_name(BATCH_PREFIX, 0)
            ):
                batch_store.write(
                    first_batch_name, create_literal_df(self.spark, [], schema)
                )
            hadoop.write_text(self.spark, batch_store.path(SUCCESS_MARKER), "")
        return self.read(name, schema)

    def write_part(self, rows: DataFrame) -> DataFrame:
        """Write `rows` as the next part of the table returned by `read_all`."""
        part_numbers = (
            int(name.removeprefix(PART_PREFIX)) for name, _ in self.each_finished()
        )
        return self.write(
            _format_numbered_name(PART_PREFIX, next(part_numbers, -1) + 1), rows
        )

    def resume(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table if a previous run committed it; otherwise build and write it."""
        return self.read(name) if self.find(name) else self.write(name, build())

    def _claims(self, topic: str) -> list[str]:
        entries = hadoop.list_names(self.spark, self.folder)
        return [entry for entry in entries if entry.startswith(f"_{topic}-")]

    def topics(self) -> list[str]:
        """Return the topics recorded in this store by `claim`."""
        entries = hadoop.list_names(self.spark, self.folder)
        return [
            entry[1:].rpartition("-")[0] for entry in entries if entry.endswith(".json")
        ]

    def is_claimed(self) -> bool:
        """Return whether a run has recorded its settings in this store."""
        return bool(self._claims("settings"))

    def settings(self, topic: str = "settings") -> dict:
        """Load the run settings recorded under `topic`."""
        if settings_files := self._claims(topic):
            return json.loads(
                hadoop.read_text(self.spark, self.path(settings_files[0]))
            )
        raise FileNotFoundError(f"{self.folder} holds no recorded {topic}")

    def claim(self, settings: Mapping[str, object], topic: str = "settings") -> None:
        """Record a run's settings, raising ValueError if a previous run used different ones."""
        settings_json = json.dumps(settings, sort_keys=True, indent=2, default=str)
        name = (
            f"_{topic}-{hashlib.sha256(settings_json.encode()).hexdigest()[:16]}.json"
        )
        settings_files = self._claims(topic)
        if not settings_files:
            hadoop.write_text(self.spark, self.path(name), settings_json)
        elif name not in settings_files:
            raise ValueError(
                f"{self.folder} belongs to a run with other settings: {settings_files[0]}"
            )
