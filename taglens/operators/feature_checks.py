"""Label and feature diagnostics to run before training.

`photos` is the output of `features.observations_by_photo`. A photo's observations share the same
tags, so they are pre-aggregated per photo before the tags are exploded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    size,
)

from taglens.defaults import MIN_SUPPORT
from taglens.operators.archive import with_total_marker
from taglens.sources.scratch import materialize


def _total(sums: DataFrame, key: str, column: str) -> Column:
    """Return `column` from the grand total row, which `with_total_marker` marks with a null key."""
    return sums.filter(f"{key} IS NULL").select(column).scalar()


def label_balance(photos: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Count the positive and negative examples each frequent class would have as a target."""
    sums = materialize(
        photos.select(
            size("top").alias("n_own"), explode(with_total_marker("top.class_id"))
        )
        .groupBy(col("col").alias("class_id"))
        .agg(count("*").alias("n_positive"), F.sum("n_own").alias("n_on_photos"))
    )
    return (
        sums.filter(f"class_id IS NOT NULL AND n_positive > {min_support}")
        .withColumn("n", _total(sums, "class_id", "n_on_photos"))
        .selectExpr(
            "class_id",
            "n_positive",
            "n - n_positive AS n_negative",
            "n_on_photos - n_positive AS n_same_photo_negative",
            "n_positive / n AS positive_share",
        )
    )


def feature_statistics(photos: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute each feature's mean, population variance and maximum, including implicit zeros."""
    per_photo = photos.selectExpr(
        "tag_ids",
        "size(top) AS n",
        "size(array_remove(top.score, 0D)) AS n_nonzero",
        "aggregate(top.score, 0D, (total, score) -> total + score) AS total",
        "aggregate(top.score, 0D, (total, score) -> total + score * score) AS squares",
        "top[0].score AS highest",
    )
    sums = materialize(
        per_photo.withColumn("tag_id", explode(with_total_marker("tag_ids")))
        .groupBy("tag_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n", "n_nonzero", "total", "squares")
            ),
            F.max("highest").alias("highest"),
        )
    )
    return (
        vocabulary.select("tag_id", "tag")
        .join(sums, "tag_id", "left")
        .fillna(0)
        .withColumn("n", _total(sums, "tag_id", "n"))
        .selectExpr(
            "tag_id",
            "tag",
            "n_nonzero",
            "total / n AS mean",
            "greatest(squares - total * total / n, 0) / n AS variance",
            "if(n > 0, highest, NULL) AS max_value",
        )
    )


def chi_square(
    photos: DataFrame, vocabulary: DataFrame, targets: Sequence[int]
) -> DataFrame:
    """Compute the 2x2 contingency table and Pearson's chi-square for each target label and tag."""
    per_photo = photos.selectExpr(
        "tag_ids", "size(top) AS n", "top.class_id AS classes"
    )
    positive_counts = (
        count_if(array_contains("classes", target)) for target in targets
    )
    sums = materialize(
        per_photo.withColumn("tag_id", explode(with_total_marker("tag_ids")))
        .groupBy("tag_id")
        .agg(F.sum("n").alias("n_with"), array(*positive_counts).alias("positives"))
    )
    contingency = (
        vocabulary.join(sums, "tag_id", "left")
        .withColumn("n", coalesce(_total(sums, "tag_id", "n_with"), lit(0)))
        .withColumn("all_positives", _total(sums, "tag_id", "positives"))
        .select("*", posexplode(lit(list(targets))).alias("place", "target"))
        .selectExpr(
            "*",
            "coalesce(positives[place], 0) AS a",
            "coalesce(n_with, 0) - a AS b",
            "coalesce(all_positives[place], 0) - a AS c",
            "n - a - b - c AS d",
        )
    )
    # Use decimals: the products overflow bigint on large inputs, and the difference must be exact.
    determinant = "double(CAST(a AS decimal(18)) * d - CAST(b AS decimal(18)) * c)"
    marginal_product = "double(a + b) * (c + d) * (a + c) * (b + d)"
    return contingency.selectExpr(
        "bigint(target) AS target",
        "tag_id",
        "tag",
        "a AS positive_with",
        "b AS negative_with",
        "c AS positive_without",
        "d AS negative_without",
        f"try_divide(n * pow({determinant}, 2), {marginal_product}) AS chi_square",
    )
