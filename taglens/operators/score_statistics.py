"""Summary statistics for the image classifier's scores on the archive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, expr

from taglens.defaults import MIN_CONFIDENT_SCORE, MIN_DISPLAY_SCORE
from taglens.operators.archive import predictions, predictions_by_photo
from taglens.operators.classification import explode_predictions
from taglens.operators.ranking import running_totals, top_per_group
from taglens.sources.scratch import broadcast_if_small, materialize

# Monotonic score bucketing. Buckets are narrowest near 0, where most scores fall.
BAND = "int(sqrt(score) * 64)"


def score_mass(
    vectors: DataFrame, max_k: int, min_score: float = MIN_DISPLAY_SCORE
) -> DataFrame:
    """For each k, summarize top-k score mass and count photos losing a score above `min_score`."""
    # Drop zeros before sorting: they make up most of each vector and add no mass.
    top_scores_expr = (
        f"slice(sort_array(array_remove(scores, 0D), false), 1, {max_k + 1})"
    )
    photos = vectors.filter("array_max(scores) IS NOT NULL").selectExpr(
        f"{top_scores_expr} AS best"
    )

    def build_row_expr(k: int) -> str:
        mass = " + ".join(f"coalesce(get(best, {i}), 0)" for i in range(k))
        return f"""named_struct(
            'k', {k},
            'n_photos', count(*),
            'mean_mass', avg({mass}),
            'min_mass', min({mass}),
            'n_cut_short', count_if(get(best, {k}) > {min_score}D))"""

    return photos.selectExpr(
        f"inline(array({', '.join(map(build_row_expr, range(1, max_k + 1)))}))"
    )


def _medians(scores: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return (class_id, median_score), sorting only the buckets that contain the median."""
    median_buckets = buckets.selectExpr(
        "class_id",
        "band",
        "sum(n) OVER (PARTITION BY class_id ORDER BY band) AS n_through",
        "n_through - n AS n_below",
        "sum(n) OVER (PARTITION BY class_id) AS n_all",
    ).filter("n_all BETWEEN 2 * n_below AND 2 * n_through")
    score_counts = (
        scores.withColumn("band", expr(BAND))
        .join(broadcast_if_small(median_buckets), ["class_id", "band"])
        .groupBy("class_id", "n_below", "n_all", "score")
        .agg(count_distinct("photo_id").alias("n"))
    )
    lower_median = "min(score) FILTER (WHERE 2 * (n_below + n_so_far) >= n_all)"
    upper_median = "min(score) FILTER (WHERE 2 * (n_below + n_so_far) > n_all)"
    return (
        running_totals(score_counts, ["class_id"], ["score"], ["n"])
        .groupBy("class_id")
        .agg(expr(f"({lower_median} + {upper_median}) / 2 AS median_score"))
    )


def class_profile(
    scores: DataFrame, confident_score: float = MIN_CONFIDENT_SCORE
) -> DataFrame:
    """Compute per-class total, top-1 and confident prediction counts and exact score statistics."""
    buckets = materialize(
        explode_predictions(predictions_by_photo(scores))
        .groupBy("class_id", expr(BAND).alias("band"))
        .agg(
            count("*").alias("n"),
            expr("count_if(rank = 1) AS n_best"),
            count_if(col("score") > confident_score).alias("n_confident"),
            F.sum("score").alias("total"),
            F.max("score").alias("max_score"),
        )
    )
    count_cols = ["n", "n_best", "n_confident"]
    return (
        buckets.groupBy("class_id")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            expr("sum(total) / sum(n) AS mean_score"),
            F.max("max_score").alias("max_score"),
        )
        .join(_medians(scores, buckets), "class_id")
        .select("class_id", *count_cols, "mean_score", "median_score", "max_score")
    )


def confusions(scores: DataFrame) -> DataFrame:
    """Compute the frequency and mean score margin of each (top class, second class) pair."""
    return (
        predictions_by_photo(scores)
        .filter("size(top) > 1")
        .groupBy(
            expr("top[0].class_id AS best_class"),
            expr("top[1].class_id AS second_class"),
        )
        .agg(
            count("*").alias("n_photos"),
            expr("avg(top[0].score - top[1].score) AS mean_margin"),
        )
        .withColumn("n_best", F.sum("n_photos").over(Window.partitionBy("best_class")))
        .selectExpr(
            "best_class",
            "second_class",
            "n_photos",
            "n_photos / n_best AS share",
            "mean_margin",
        )
    )


def top_photos(tags: DataFrame, scores: DataFrame, k: int) -> DataFrame:
    """Return the `k` highest-scoring photos per class, with all their tags ordered by position.

    The top photos are selected first so that only their tags are shuffled.
    """
    order_by = [desc("score"), "photo_id"]
    top_k = materialize(top_per_group(predictions(scores), ["class_id"], order_by, k))
    photo_tags = (
        tags.filter("tag IS NOT NULL")
        .join(broadcast_if_small(top_k.select("photo_id")), "photo_id", "left_semi")
        .groupBy("photo_id")
        .agg(expr("sort_array(collect_set(struct(pos, tag))).tag AS tags"))
    )
    return top_k.join(photo_tags, "photo_id", "left").selectExpr(
        "class_id", "rank", "photo_id", "score", "coalesce(tags, array()) AS tags"
    )
