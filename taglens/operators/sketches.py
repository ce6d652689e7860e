"""Approximate aggregations with known error, using sketches of bounded size."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    unix_date,
    xxhash64,
)

from taglens.defaults import MIN_DISPLAY_SCORE, VOCAB_SIZE
from taglens.functions.batches import rebatch
from taglens.functions.dates import utc_day
from taglens.operators.archive import (
    predictions,
    classes_above_threshold,
    join_distinct_tags,
)
from taglens.operators.vocabulary import build_vocabulary

USES_PER_CHUNK = 2_000_000

# 2^14 HyperLogLog registers: 16 KB at most, with a standard error of 0.8%.
HLL_PRECISION = 14

# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def frequent_tags(
    uses: DataFrame, size: int = VOCAB_SIZE, error: float = 2e-5
) -> DataFrame:
    """Build a (tag_id, tag, n) vocabulary that undercounts by at most `error` times total uses.

    Uses lossy counting: each task counts one chunk at a time and drops tags whose share of the
    chunk is at most `error`, so the long tail is never shuffled. The top `size` tags of each chunk
    are always kept, to fill the vocabulary even when there are no heavy hitters.
    """

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch(batches, USES_PER_CHUNK):
            tags, counts = chunk["tag"].value_counts().flatten()
            keep_mask = counts.to_numpy() > error * chunk.num_rows
            keep_mask[np.argsort(counts.to_numpy())[-size:]] = True
            yield pa.record_batch({"tag": tags, "n": counts}).filter(keep_mask)

    tags = uses.select("tag")
    partial_counts = tags.mapInArrow(count_chunks, f"{tags.schema.toDDL()}, n bigint")
    return build_vocabulary(
        partial_counts.groupBy("tag").agg(F.sum("n").alias("n")), size
    )


def approx_distinct_per_class(
    tags: DataFrame, scores: DataFrame, min_score: float = MIN_DISPLAY_SCORE
) -> DataFrame:
    """Estimate the number of distinct tagged photos and distinct tags for each class."""
    # Hashes are cheaper to shuffle than tags, and HLL sketches would ignore the empty-string tag.
    hashed = tags.filter("tag IS NOT NULL").withColumn("tag", xxhash64("tag"))
    estimates = (
        hll_sketch_estimate(hll_sketch_agg(column, HLL_PRECISION)).alias(name)
        for column, name in [
            ("photo_id", "n_photos_estimate"),
            ("tag", "n_tags_estimate"),
        ]
    )
    return (
        join_distinct_tags(hashed, classes_above_threshold(scores, min_score))
        .withColumn("class_id", explode("classes"))
        .groupBy("class_id")
        .agg(*estimates)
    )


def daily_tag_sketches(tags: DataFrame) -> DataFrame:
    """Return (day, sketch) with a HyperLogLog sketch of the tags used on each UTC day."""
    return (
        tags.filter("tag IS NOT NULL AND tagged_at IS NOT NULL")
        .select(utc_day("tagged_at").alias("day"), xxhash64("tag").alias("tag"))
        .groupBy("day")
        .agg(hll_sketch_agg("tag", HLL_PRECISION).alias("sketch"))
    )


def tag_growth(sketches: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate daily, rolling and cumulative distinct tag counts from the daily sketches.

    There is one sketch per day regardless of archive size, so an unpartitioned window is safe.
    """
    by_day = Window.orderBy(unix_date("day"))
    windows = {
        "n_day": by_day.rangeBetween(0, 0),
        f"n_{window_days}_days": by_day.rangeBetween(1 - window_days, 0),
        "n_so_far": by_day.rangeBetween(Window.unboundedPreceding, 0),
    }
    merged = sketches.select(
        "day",
        *(
            hll_union_agg("sketch").over(spec).alias(name)
            for name, spec in windows.items()
        ),
    )
    # An unmerged sketch's estimate depends on insertion order. A self-union forces the estimate
    # to use only the registers, so equal sets give equal estimates.
    return merged.select(
        "day",
        *(hll_sketch_estimate(hll_union(name, name)).alias(name) for name in windows),
    )


def score_quantiles(scores: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Return (class_id, percent, n, score): approximate score percentiles with exact counts."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        predictions(scores)
        .groupBy("class_id")
        .agg(
            lit(list(percentiles)).alias("percent"),
            count("*").alias("n"),
            percentile_approx("score", fractions, QUANTILE_ACCURACY).alias("score"),
        )
        .select("class_id", "n", inline(arrays_zip("percent", "score")))
        .select("class_id", "percent", "n", "score")
    )


def approx_roc_auc(examples: DataFrame, n_quantiles: int = 1000) -> DataFrame:
    """Estimate each model's ROC AUC from `n_quantiles` probability quantiles per label.

    Unlike fixed-width bins, quantiles adapt to the distribution and handle tightly clustered
    probabilities. The worst-case error is about 1 / n_quantiles + 2 / QUANTILE_ACCURACY.
    """
    midpoints = ", ".join(f"{(i + 0.5) / n_quantiles}D" for i in range(n_quantiles))
    quantiles_expr = (
        f"percentile_approx(probability, array({midpoints}), {QUANTILE_ACCURACY})"
    )
    quantiles = (
        examples.filter("probability IS NOT NULL AND label IS NOT NULL")
        .groupBy("class_id", "label")
        .agg(count("*").alias("n"), expr(quantiles_expr).alias("quantiles"))
        .select("class_id", "label", "n", explode("quantiles").alias("probability"))
    )
    negatives = expr("count_if(label = 0)")
    window = Window.partitionBy("class_id").orderBy("probability")
    negatives_below = (
        negatives.over(window) - negatives.over(window.rangeBetween(0, 0)) / 2
    )
    return (
        quantiles.withColumn("share_beaten", negatives_below / n_quantiles)
        .groupBy("class_id")
        .agg(
            expr("max(if(label = 1, n, 0)) AS n_positive"),
            expr("max(if(label = 0, n, 0)) AS n_negative"),
            expr("avg(share_beaten) FILTER (WHERE label = 1) AS area_estimate"),
        )
        .withColumn("area_estimate", expr("if(n_negative > 0, area_estimate, NULL)"))
    )
