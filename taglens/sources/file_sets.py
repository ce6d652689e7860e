"""File sets that are filtered and joined by path before reading, to avoid shuffling content."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, greatest, lit, pmod, xxhash64

from taglens.sources.folders import read_files
from taglens.sources.scratch import materialize, estimate_row_bytes

# Size limit for the rows that are broadcast to select one batch from a table.
MAX_SENT_BYTES = 128 * 2**20

Batch = Callable[[], DataFrame]


class FileSet(Protocol):
    """Files stored in a folder tree or packed into a table."""

    def listing(self) -> DataFrame:
        """Return one row per file with `path`, `n_bytes` and any columns needed to locate it."""

    def in_batches(self, selected: DataFrame, max_bytes: int) -> list[Batch]:
        """Return callables that each load selected rows with about `max_bytes` of `content`.

        `selected` is a materialized table of listing rows. Duplicates and extra columns are allowed.
        """


@dataclass(frozen=True)
class FolderFiles:
    """Files under `root`, as listed by `list_files`. Only selected files are opened."""

    root: str
    files: DataFrame

    def listing(self) -> DataFrame:
        """Return the file listing."""
        return self.files

    def in_batches(self, selected: DataFrame, max_bytes: int) -> list[Batch]:
        """Hash-partition the selected rows into batches."""
        (n_bytes,) = selected.selectExpr(
            "coalesce(sum(greatest(n_bytes, 1)), 0)"
        ).first()
        n_batches = math.ceil(n_bytes / max_bytes)
        shards = (
            _select_shard(selected, number, n_batches) for number in range(n_batches)
        )
        return [partial(read_files, shard, self.root) for shard in shards]


def _select_shard(rows: DataFrame, number: int, n_shards: int) -> DataFrame:
    return rows.filter(pmod(xxhash64(*rows.columns, lit(n_shards)), n_shards) == number)


def stored_in() -> Column:
    """Return a column with the path of the data file that each row was read from."""
    return col("_metadata.file_path").alias("stored_in")


@dataclass(frozen=True)
class PackedFiles:
    """Files packed as Parquet rows. `current` has the live versions and `stored` has them all."""

    current: DataFrame
    stored: DataFrame

    @classmethod
    def of(cls, table: DataFrame) -> Self:
        """Create a file set from a table that is read directly from its data files."""
        with_source_file = table.select("*", stored_in())
        return cls(with_source_file, with_source_file)

    def listing(self) -> DataFrame:
        """Return the current files, with the data file containing each one in `stored_in`."""
        return self.current.select("path", "n_bytes", "stored_in")

    def in_batches(self, selected: DataFrame, max_bytes: int) -> list[Batch]:
        """Broadcast-join the selected rows to their content, using data files as buckets.

        Each batch scans only its own data files and broadcasts only the matching rows, up to
        `MAX_SENT_BYTES`. If a single data file exceeds the limit, its selected rows are sharded and
        the file is scanned once per shard.
        """
        broadcast_fraction = (
            estimate_row_bytes(selected.drop("stored_in")) / MAX_SENT_BYTES
        )
        row_cost = greatest("n_bytes", ceil(broadcast_fraction * max_bytes))
        # Safe to collect: one row per data file, and Spark already lists those on the driver.
        file_costs = sorted(
            selected.groupBy("stored_in").agg(F.sum(row_cost)).collect()
        )
        file_groups = list(_pack_batches(file_costs, max_bytes))
        if file_groups[1:]:
            # Sort by data file so that each batch can skip the rows of other batches.
            partitioned = selected.repartitionByRange(
                "stored_in", xxhash64(*selected.columns)
            )
            selected = materialize(partitioned.sortWithinPartitions("stored_in"))
        stored = self.stored.drop(*selected.drop("path", "stored_in").columns)

        def read_batch(data_files: list[str], number: int, n_shards: int) -> DataFrame:
            def filter_and_bucket(rows: DataFrame) -> DataFrame:
                batch_rows = rows.filter(col("stored_in").isin(data_files))
                return batch_rows.withColumn("bucket", xxhash64("stored_in")).drop(
                    "stored_in"
                )

            lookup = broadcast(
                filter_and_bucket(_select_shard(selected, number, n_shards))
            )
            return (
                filter_and_bucket(stored)
                .join(lookup, ["bucket", "path"])
                .drop("bucket")
            )

        return [
            partial(read_batch, data_files, number, n_shards)
            for data_files, n_shards in file_groups
            for number in range(n_shards)
        ]


def _pack_batches(
    costs: list[tuple[str, int]], limit: int
) -> Iterator[tuple[list[str], int]]:
    """Group consecutive files up to a total cost of `limit`, yielding (names, shard count).

    A file that exceeds the limit forms its own group with multiple shards.
    """
    names, total = [], 0
    for name, cost in costs:
        if names and total + cost > limit:
            yield names, math.ceil(total / limit)
            names, total = [], 0
        names.append(name)
        total += cost
    if names:
        yield names, math.ceil(total / limit)
