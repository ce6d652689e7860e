"""Mitigate data skew by salting only the hot keys that are too large for a single task."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from taglens.sources.scratch import materialize

# Caps the size of the broadcast table. Any excluded key has under 1/100,000 of the rows.
MAX_HOT_KEYS = 100_000


class HotKeys:
    """Keys with at least `rows_per_slice` rows and the number of salt buckets (slices) for each.

    Call `salt` on the skewed side of a join or aggregation and `replicate` on the other side, then
    join or group on both the key and the `salt` column. Results do not depend on which keys are
    considered hot. Set `eager` to materialize the hot keys up front when many joins reuse them.
    """

    def __init__(
        self, rows: DataFrame, key: str, rows_per_slice: int, eager: bool = False
    ):
        slices = (
            rows.groupBy(key)
            .agg(expr(f"int(count(*) DIV {rows_per_slice}) + 1 AS n_slices"))
            .filter("n_slices > 1")
            .orderBy(desc("n_slices"), key)
            .limit(MAX_HOT_KEYS)
        )
        self.key = key
        self.slices = materialize(slices) if eager else slices

    def _with_salt(self, rows: DataFrame, salt: Column) -> DataFrame:
        joined = rows.join(broadcast(self.slices), self.key, "left")
        return joined.withColumn("salt", salt).drop("n_slices")

    def salt(self, rows: DataFrame, hash_col: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets by hashing `hash_col`."""
        return self._with_salt(
            rows, expr(f"coalesce(pmod(hash({hash_col}), n_slices), 0)")
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        return self._with_salt(
            rows, expr("explode(sequence(0, coalesce(n_slices, 1) - 1))")
        )


def make_salted_edge_join(
    edges: DataFrame, key: str, hash_col: str, rows_per_slice: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins `edges` to one row per `key`, for reuse across iterations."""
    hot_keys = HotKeys(edges, key, rows_per_slice, eager=True)
    if hot_keys.slices.isEmpty():
        return lambda df: edges.join(df, key)
    salted_edges = materialize(hot_keys.salt(edges, hash_col))
    return lambda df: salted_edges.join(hot_keys.replicate(df), [key, "salt"])
