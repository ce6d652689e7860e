"""An append-only table that uses per-file key ranges to skip files during lookups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, length, lit, lpad, xxhash64
from pyspark.sql.types import StructType

from taglens.operators.ranking import running_totals
from taglens.sources.part_log import PartLog
from taglens.sources.scratch import short_lived_results
from taglens.sources.store import Store

RANGE_SCHEMA = "part string, file string, low string, high string"
# Limits read amplification per part for a single-key lookup.
ROWS_PER_FILE = 250_000


class KeyedLog(PartLog):
    """A `PartLog` with parts sorted by a string `key` and per-file min/max keys in `ranges`.

    Shorter keys sort first, so numeric keys sort by value. If keys arrive roughly in order, looking
    up recent keys reads only recent files, regardless of log size. A late-arriving key reads at
    most one extra file per part beyond those that contain it. Keys must not be null.
    """

    def __init__(self, store: Store, schema: StructType | str, key: str, ranges: Store):
        super().__init__(store, schema)
        self.key = key
        self.ranges = ranges

    def _order(self) -> Column:
        return concat(lpad(length(self.key).cast("string"), 10, "0"), col(self.key))

    def _arranged(self, rows: DataFrame, is_merge: bool) -> DataFrame:
        if not is_merge:
            # Range partitioning samples its input, evaluating a possibly expensive source twice.
            return rows.sortWithinPartitions(self._order())
        partitioned = rows.repartitionByRange(self._order(), xxhash64(*rows.columns))
        return partitioned.sortWithinPartitions(self._order())

    def _store(self, name: str, rows: DataFrame) -> None:
        if not self.store.find(name):
            self.store.write(name, rows, rows_per_file=ROWS_PER_FILE)

    def _ranges_of(self, name: str) -> str:
        """Return the path of a part's per-file key range index, building it on first use."""
        if not self.ranges.find(name):
            rows = self.store.read(name, self.schema)
            by_file = rows.groupBy(
                lit(name).alias("part"), expr("_metadata.file_name AS file")
            )
            bounds = F.min(self._order()).alias("low"), F.max(self._order()).alias(
                "high"
            )
            self.ranges.write(name, by_file.agg(*bounds))
        return self.ranges.find(name)

    def read_for(self, lookup_keys: DataFrame, last: int) -> DataFrame:
        """Return a superset of the rows matching `lookup_keys` from the parts up to `last`.

        To avoid comparing every key with every file, the keys and file bounds are sorted together
        with a running count of keys. A file is read if the count increases between its bounds.
        """
        spark = self.store.spark
        folders = self.folders(last=last)
        if not folders:
            return self.read(last=last)
        ranges = spark.read.schema(RANGE_SCHEMA).parquet(*map(self._ranges_of, folders))
        bounds = ranges.selectExpr(
            "stack(2, low, -1, high, 1) AS (at, side)", "part", "file", "0 AS n"
        )
        bounds_and_keys = bounds.union(
            lookup_keys.select(self._order(), *map(lit, (0, "", "", 1)))
        )
        with short_lived_results():
            totals = running_totals(
                bounds_and_keys, [], ["at", "side", "part", "file"], ["n"]
            )
            key_counts = totals.groupBy("part", "file").agg(
                expr("sum(side * n_so_far) AS n_keys")
            )
            # Safe to collect: one row per file to read, and Spark lists those on the driver anyway.
            candidate_files = key_counts.filter("n_keys > 0").collect()
        paths = (f"{folders[row.part]}/{row.file}" for row in candidate_files)
        return spark.read.schema(self.schema).parquet(*paths)
