"""Association metrics between tags and predicted classes, based on photo counts.

Each tag has at most one count row per class, so windows partitioned by tag stay small even for
hot keys.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr

from taglens.defaults import MIN_CONFIDENT_SCORE, MIN_SUPPORT
from taglens.operators.archive import (
    best_classes,
    filter_by_score,
    classes_above_threshold,
    join_distinct_tags,
    with_total_marker,
)
from taglens.operators.ranking import top_per_group
from taglens.sources.scratch import broadcast_if_small, materialize


def tag_class_counts(
    tags: DataFrame, photos: DataFrame, min_both: int = 1
) -> DataFrame:
    """Count tag-class co-occurrences, returning (tag, class_id, n_both, n_tag).

    `photos` must have `photo_id` and `classes` columns. `n_tag` counts the photos with the tag, and
    `n_both` those that also have the class. Pairs on fewer than `min_both` photos are dropped.
    """
    return (
        join_distinct_tags(tags, photos)
        .select("tag", explode(with_total_marker("classes")).alias("class_id"))
        .groupBy("tag", "class_id")
        .agg(count("*").alias("n_both"))
        .filter(col("n_both") >= min_both)
        .withColumn("n_tag", F.max("n_both").over(Window.partitionBy("tag")))
        .filter("class_id IS NOT NULL")
    )


def _class_sizes(tags: DataFrame, photos: DataFrame) -> DataFrame:
    """Count tagged photos per class as (class_id, n_class); the null class holds the total."""
    tagged_photo_ids = tags.filter("tag IS NOT NULL").select("photo_id").distinct()
    return broadcast_if_small(
        photos.join(tagged_photo_ids, "photo_id")
        .select(explode(with_total_marker("classes")).alias("class_id"))
        .groupBy("class_id")
        .agg(count("*").alias("n_class"))
    )


def lift(
    tags: DataFrame, scores: DataFrame, min_score: float = MIN_CONFIDENT_SCORE
) -> DataFrame:
    """Compute confidence and lift for tag-class pairs that co-occur on at least two photos."""
    photos = classes_above_threshold(scores, min_score, keep_empty=True)
    class_sizes = _class_sizes(tags, photos)
    return (
        tag_class_counts(tags, photos, min_both=2)
        .join(class_sizes, "class_id")
        .withColumn(
            "n", class_sizes.filter("class_id IS NULL").select("n_class").scalar()
        )
        .selectExpr(
            "class_id",
            "tag",
            "n_both",
            "n_tag",
            "n_class",
            "n_both / n_tag AS confidence",
            "double(n_both) * n / (double(n_tag) * n_class) AS lift",
        )
    )


def signature_tags(tags: DataFrame, scores: DataFrame, k: int) -> DataFrame:
    """Return the top `k` tags per class, ranked by F1 as predictors of a photo's top-1 class."""
    photos = best_classes(scores).selectExpr("photo_id", "array(class_id) AS classes")
    f1_scores = (
        tag_class_counts(tags, photos, min_both=2)
        .join(_class_sizes(tags, photos), "class_id")
        .selectExpr("class_id", "tag", "n_both", "2 * n_both / (n_tag + n_class) AS f1")
    )
    return top_per_group(f1_scores, ["class_id"], [desc("f1"), "tag"], k)


def best_class_counts(labelled_photos: DataFrame) -> DataFrame:
    """Aggregate the output of `archive.labelled_tag_sets` to (tag_id, class_id, n_both)."""
    return (
        labelled_photos.select(explode("tag_ids").alias("tag_id"), "class_id")
        .groupBy("tag_id", "class_id")
        .agg(count("*").alias("n_both"))
    )


def class_entropy(labelled_photos: DataFrame) -> DataFrame:
    """Compute the entropy, in bits, of each vocabulary tag's top-1 class distribution."""
    return (
        best_class_counts(labelled_photos)
        .withColumn("n_photos", F.sum("n_both").over(Window.partitionBy("tag_id")))
        .groupBy("tag_id", "n_photos")
        .agg(
            count("*").alias("n_classes"),
            expr("max(struct(n_both, class_id)).class_id AS top_class"),
            expr("max(n_both) / n_photos AS top_share"),
            expr("sum(n_both / n_photos * log2(n_photos / n_both)) AS entropy"),
        )
    )


def mismatches(
    tags: DataFrame,
    scores: DataFrame,
    min_score: float = MIN_CONFIDENT_SCORE,
    min_support: int = MIN_SUPPORT,
) -> DataFrame:
    """Find confidently classified photos whose tags imply only other classes.

    A tag *implies* its majority class: the top-1 class of more than `min_support`, and more than
    half, of the tag's confidently classified photos.
    """
    tagged_photos = materialize(
        join_distinct_tags(tags, best_classes(filter_by_score(scores, min_score)))
    )
    majority_classes = materialize(
        tagged_photos.groupBy("tag", "class_id")
        .agg(count("*").alias("n_both"))
        .withColumn("n_tag", F.sum("n_both").over(Window.partitionBy("tag")))
        .filter(f"n_both > {min_support} AND 2 * n_both > n_tag")
        .selectExpr("tag", "class_id AS other_class")
    )
    photo_cols = ["photo_id", "class_id", "score"]
    return (
        tagged_photos.join(majority_classes, "tag")
        .groupBy(*photo_cols, "other_class")
        .agg(count("*").alias("n_pointing"))
        .groupBy(*photo_cols)
        .agg(
            expr("bool_or(other_class = class_id) AS is_confirmed"),
            expr("max(struct(n_pointing, other_class)) AS winner"),
        )
        .filter("NOT is_confirmed")
        .select(*photo_cols, "winner.other_class", "winner.n_pointing")
    )
