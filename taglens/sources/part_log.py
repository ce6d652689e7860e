"""An append-only table of numbered parts, with tiered compaction to keep reads fast."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from taglens.sources.store import Store

PARTS_PER_MERGE = 32


def _format_part_name(last: int, n_parts: int) -> str:
    return f"{last:010d}-{n_parts:010d}"


class PartLog:
    """A log of immutable parts, numbered from 0.

    Every `PARTS_PER_MERGE` parts are merged into one, and merged parts are merged again in the same
    way. A read therefore opens a few dozen folders even for a long log, and each row is copied only
    once per level. Nothing is deleted, so concurrent readers are unaffected.
    """

    def __init__(self, store: Store, schema: StructType | str):
        self.store = store
        self.schema = schema

    def has(self, number: int) -> bool:
        """Return whether the given part has been written."""
        return bool(self.store.find(_format_part_name(number, 1)))

    def folders(self, first: int = 0, last: float = math.inf) -> dict[str, str]:
        """Return the fewest folders that cover parts `first` through `last`, keyed by name."""

        def is_in_range(name: str) -> bool:
            end, n_parts = map(int, name.split("-"))
            return end <= last and end - n_parts + 1 >= first

        paths = {}
        for name, path in self.store.each_finished(is_in_range):
            end, n_parts = map(int, name.split("-"))
            last = end - n_parts
            paths[name] = path
        return paths

    def read(self, first: int = 0, last: float = math.inf) -> DataFrame:
        """Read parts `first` through `last`, or all parts by default."""
        paths = self.folders(first, last).values()
        return self.store.spark.read.schema(self.schema).parquet(*paths)

    def _arranged(self, rows: DataFrame, is_merge: bool) -> DataFrame:
        return rows.hint("rebalance") if is_merge else rows

    def _store(self, name: str, rows: DataFrame) -> None:
        self.store.resume(name, lambda: rows)

    def append(self, rows: DataFrame, number: int) -> None:
        """Write a part unless it already exists, then run any merges that are due."""
        self._store(_format_part_name(number, 1), self._arranged(rows, is_merge=False))
        n_parts = PARTS_PER_MERGE
        while (number + 1) % n_parts == 0:
            merged = self.read(number + 1 - n_parts, number)
            self._store(
                _format_part_name(number, n_parts),
                self._arranged(merged, is_merge=True),
            )
            n_parts *= PARTS_PER_MERGE
