"""Apriori-style mining of association rules from small tag sets to the top predicted class."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr

from taglens.defaults import MIN_SUPPORT
from taglens.sources.scratch import broadcast_if_small, materialize


def _frequent_itemsets(candidates: DataFrame, min_photos: int) -> DataFrame:
    """Return (tag_set, class_id, n_set, n_both) where joint support is at least `min_photos`."""
    return (
        candidates.groupBy("tag_set", "class_id")
        .agg(count("*").alias("n_both"))
        .withColumn("n_set", F.sum("n_both").over(Window.partitionBy("tag_set")))
        .filter(col("n_both") >= min_photos)
    )


def _candidate_extensions(itemsets: DataFrame) -> DataFrame:
    """Return (tag_set, additions), listing the lower tag ids that may yield a frequent superset.

    For a given class, {x, y, ...} can be frequent only if both {x, ...} and {y, ...} are. Extending
    only with lower ids, which are the more frequent tags, keeps the candidate lists short.
    """
    suffix_window = (
        Window.partitionBy("class_id", expr("slice(tag_set, 2, size(tag_set))"))
        .orderBy("tag_set")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        itemsets.withColumn(
            "lower", collect_list(expr("tag_set[0]")).over(suffix_window)
        )
        .filter("size(lower) > 0")
        .groupBy("tag_set")
        .agg(expr("array_distinct(flatten(collect_list(lower))) AS additions"))
    )


def mine_class_rules(
    labelled: DataFrame,
    max_size: int = 3,
    min_support: int = MIN_SUPPORT,
    min_support_ratio: Fraction | float = Fraction(1, 2000),
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine class association rules from the output of `archive.labelled_tag_sets`.

    A rule must match more than `min_support` photos and at least `min_support_ratio` of all photos,
    with confidence above `min_confidence`. Only tag subsets that can still become rules are
    generated, so photos with hundreds of tags are cheap to process without truncation.
    """
    photos = materialize(labelled.select("tag_ids", "class_id"))
    min_photos = max(min_support + 1, math.ceil(photos.count() * min_support_ratio))
    candidates = photos.selectExpr("*", "explode(tag_ids) AS added").selectExpr(
        "tag_ids", "class_id", "array(added) AS tag_set"
    )
    levels = [materialize(_frequent_itemsets(candidates, min_photos))]
    while len(levels) < max_size:
        candidates = (
            candidates.join(
                broadcast_if_small(_candidate_extensions(levels[-1])), "tag_set"
            )
            .selectExpr("*", "explode(array_intersect(additions, tag_ids)) AS added")
            .selectExpr(
                "tag_ids", "class_id", "concat(array(added), tag_set) AS tag_set"
            )
        )
        levels.append(materialize(_frequent_itemsets(candidates, min_photos)))
    return (
        reduce(DataFrame.unionByName, levels)
        .selectExpr(
            "array_join(CAST(tag_set AS array<string>), ',') AS tag_set",
            "class_id",
            "n_set",
            "n_both",
            "n_both / n_set AS confidence",
        )
        .filter(col("confidence") > min_confidence)
    )
