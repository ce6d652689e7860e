"""Agreement between classifier predictions and user-assigned tags.

A photo *matches* a class if one of its tags equals one of the comma-separated synonyms in the
class name, ignoring spaces and ASCII case. Only photos with both a tag and a score are included.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    collect_set,
    count,
    explode,
    expr,
    split,
    try_divide,
)

from taglens.functions.text import match_key
from taglens.operators.archive import best_classes, predictions_by_photo
from taglens.sources.scratch import broadcast_if_small, materialize


def match_tags_to_classes(tags: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (photo_id, named) with each tagged photo's matching classes, often an empty array."""
    synonyms = (
        labels.select(
            "class_id", explode(split(match_key("name"), ",")).alias("synonym")
        )
        .filter("synonym != ''")
        .transform(broadcast_if_small)
    )
    return (
        tags.filter("tag IS NOT NULL")
        .select("photo_id", match_key("tag").alias("synonym"))
        .join(synonyms, "synonym", "left")
        .groupBy("photo_id")
        .agg(collect_set("class_id").alias("named"))
    )


def name_agreement(tags: DataFrame, scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute how often each named class is predicted for the photos that match it."""
    class_names = materialize(labels.filter("name != ''").select("class_id", "name"))
    counts = (
        match_tags_to_classes(tags, class_names)
        .join(predictions_by_photo(scores), "photo_id")
        .selectExpr(
            "*", "explode(array_union(named, array(top[0].class_id))) AS class_id"
        )
        .selectExpr(
            "class_id",
            "array_contains(named, class_id) AS is_named",
            "top[0].class_id = class_id AS is_best",
            "array_contains(top.class_id, class_id) AS is_kept",
        )
        .groupBy("class_id")
        .agg(
            expr("count_if(is_named) AS n_named"),
            expr("count_if(is_best) AS n_best"),
            expr("count_if(is_named AND is_best) AS n_named_best"),
            expr("count_if(is_named AND is_kept) AS n_named_kept"),
        )
    )
    return (
        class_names.join(counts, "class_id", "left")
        .fillna(0)
        .withColumn("agreement", try_divide("n_named_best", "n_named"))
    )


def calibration(tags: DataFrame, scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the fraction of photos that match their top-1 class, per score bin of width 0.1."""
    return (
        match_tags_to_classes(tags, labels)
        .join(best_classes(scores), "photo_id")
        .groupBy(expr("int(least(floor(10 * score), 9)) AS band"))
        .agg(
            count("*").alias("n_photos"),
            expr("count_if(array_contains(named, class_id)) AS n_confirmed"),
            expr("n_confirmed / n_photos AS confirmed_share"),
            avg("score").alias("mean_score"),
        )
    )
