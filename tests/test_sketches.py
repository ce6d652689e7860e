"""Test sketches on inputs large enough to make their results approximate."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from taglens.operators import sketches
from tests.helpers import rows_of


def test_lossy_counts_stay_within_error_bound(spark, monkeypatch):
    monkeypatch.setattr(sketches, "USES_PER_CHUNK", 2000)
    tags = np.random.default_rng(1).zipf(1.2, 60_000).astype(str)
    top_df = sketches.frequent_tags(
        spark.createDataFrame(pa.table({"tag": tags})), 40, error=0.004
    )
    estimates = dict(rows_of(top_df, "tag", "n"))
    exact = Counter(tags)
    max_error = 0.004 * len(tags)
    undercounts = [exact[tag] - n for tag, n in estimates.items()]
    assert (
        len(estimates) == 40
        and min(undercounts) >= 0
        and 0 < max(undercounts) <= max_error
    )
    max_omitted_count = max(n for tag, n in exact.items() if tag not in estimates)
    assert max_omitted_count <= min(exact[tag] for tag in estimates) + max_error


def test_frequent_tags_fills_vocabulary_without_heavy_hitters(spark):
    tags_df = spark.range(5000).selectExpr("string(id) AS tag")
    assert sketches.frequent_tags(tags_df, 40, error=0.1).count() == 40


def test_growth_estimates_ignore_row_order_and_duplicates(spark):
    tags_df = spark.range(0, 90_000, 1, 1).selectExpr(
        "string(id % 50000) AS tag",
        "timestamp_seconds((id DIV 30000) * 20 * 86400) AS tagged_at",
    )
    shuffled_df = (
        tags_df.union(tags_df).repartition(7).sortWithinPartitions(F.hash("tag"))
    )
    growth_df, shuffled_growth_df = (
        sketches.tag_growth(sketches.daily_tag_sketches(df))
        for df in (tags_df, shuffled_df)
    )
    assert rows_of(growth_df) == rows_of(shuffled_growth_df)
    expected = [
        (30_000, 30_000, 30_000),
        (30_000, 50_000, 50_000),
        (30_000, 50_000, 50_000),
    ]
    assert np.allclose([row[1:] for row in rows_of(growth_df)], expected, rtol=0.03)
