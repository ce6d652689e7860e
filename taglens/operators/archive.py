"""Cleaned views of the archive tables, shared by all archive analyses.

`tags` is the raw `photo_tags` table and `scores` is the raw `photo_scores` table. They may contain
duplicate rows and null tags or scores. Every view deduplicates rows and excludes those nulls.
Per-photo arrays are bounded in length by the vocabulary size or the number of model classes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    explode,
    expr,
    lit,
    sort_array,
    when,
)

from taglens.defaults import VOCAB_SIZE
from taglens.operators.salting import HotKeys
from taglens.operators.vocabulary import (
    build_vocabulary,
    count_tags,
    read_vocabulary,
    with_tag_ids,
)

# Photos with more tags than this are processed in multiple slices.
TAGS_PER_SLICE = 5_000


def tag_uses(tags: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return distinct non-null tag occurrences as (photo_id, pos, tag), plus any `extra_cols`."""
    return (
        tags.filter("tag IS NOT NULL")
        .select("photo_id", "pos", "tag", *extra_cols)
        .distinct()
    )


def load_or_build_vocabulary(
    tags: DataFrame, size: int = VOCAB_SIZE, path: str | None = None
) -> DataFrame:
    """Return the most frequent tags as (tag_id, tag, n), read from `path` or built from `tags`."""
    if path:
        return read_vocabulary(tags.sparkSession, path, size).select(
            "tag_id", "tag", "n"
        )
    return build_vocabulary(count_tags(tag_uses(tags)), size)


def encode_tags(tags: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Encode each photo as (photo_id, tag_ids, n_unknown), preserving tag order and repeated tags.

    Rows are deduplicated within bounded slices of a photo's tag list, so only the final result is
    ever aggregated in full.
    """
    tag_slices = (
        with_tag_ids(tags, vocabulary, "left")
        .groupBy("photo_id", expr(f"pos DIV {TAGS_PER_SLICE} AS stretch"))
        .agg(
            expr(
                "sort_array(collect_set((pos, tag_id)) FILTER (WHERE tag_id >= 0)) AS known"
            ),
            expr(
                "size(collect_set(pos) FILTER (WHERE tag_id IS NULL AND tag IS NOT NULL)) AS n"
            ),
        )
        .selectExpr(
            "photo_id", "struct(stretch, known.tag_id AS tag_ids) AS piece", "n"
        )
    )
    return tag_slices.groupBy("photo_id").agg(
        expr("flatten(sort_array(collect_list(piece)).tag_ids) AS tag_ids"),
        F.sum("n").alias("n_unknown"),
    )


def tag_sets(
    tags: DataFrame, vocabulary: DataFrame, keep_empty: bool = False
) -> DataFrame:
    """Return (photo_id, tag_ids) with each photo's distinct vocabulary tag ids in ascending order.

    Photos with only out-of-vocabulary tags are dropped unless `keep_empty` is set.
    """
    return (
        with_tag_ids(
            tags.filter("tag IS NOT NULL"),
            vocabulary,
            "left" if keep_empty else "inner",
        )
        .groupBy("photo_id")
        .agg(sort_array(collect_set("tag_id")).alias("tag_ids"))
    )


def predictions(scores: DataFrame) -> DataFrame:
    """Return distinct (photo_id, class_id, score) rows with a non-null score."""
    return (
        scores.filter("score IS NOT NULL")
        .select("photo_id", "class_id", "score")
        .distinct()
    )


def predictions_by_photo(scores: DataFrame) -> DataFrame:
    """Return (photo_id, top), with (score, class_id) structs sorted descending on both fields."""
    return (
        scores.filter("score IS NOT NULL")
        .groupBy("photo_id")
        .agg(expr("sort_array(collect_set(struct(score, class_id)), false) AS top"))
    )


def best_classes(scores: DataFrame) -> DataFrame:
    """Return each photo's top-1 (photo_id, class_id, score); ties go to the higher class id."""
    return (
        scores.filter("score IS NOT NULL")
        .groupBy("photo_id")
        .agg(expr("max(struct(score, class_id)) AS best"))
        .select("photo_id", "best.class_id", "best.score")
    )


def filter_by_score(rows: DataFrame, min_score: float) -> DataFrame:
    """Return the rows with a score strictly greater than `min_score`."""
    return rows.filter(col("score") > min_score)


def classes_above_threshold(
    scores: DataFrame, min_score: float, keep_empty: bool = False
) -> DataFrame:
    """Return (photo_id, classes) with each photo's classes that score above `min_score`.

    Scored photos with no such class are dropped unless `keep_empty` is set.
    """
    filtered = (
        scores.filter("score IS NOT NULL")
        if keep_empty
        else filter_by_score(scores, min_score)
    )
    confident_class = when(col("score") > min_score, col("class_id"))
    return filtered.groupBy("photo_id").agg(
        collect_set(confident_class).alias("classes")
    )


def labelled_tag_sets(
    tags: DataFrame, scores: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return (photo_id, tag_ids, class_id) for photos with vocabulary tags and a top-1 class."""
    return tag_sets(tags, vocabulary).join(
        best_classes(scores).drop("score"), "photo_id"
    )


def with_total_marker(array: Column | str) -> Column:
    """Append a null sentinel, whose group holds the grand total after exploding and grouping."""
    return array_append(array, lit(None))


def _join_distinct_values(
    tags: DataFrame, values: DataFrame, photos: DataFrame
) -> DataFrame:
    """Join the distinct (photo_id, value) rows to `photos`, shuffling them only once."""
    # Only heavily tagged photos have high positions, and Parquet statistics make this filter cheap.
    hot_keys = HotKeys(
        tags.filter(f"pos >= {TAGS_PER_SLICE}"), "photo_id", TAGS_PER_SLICE
    )
    return (
        hot_keys.salt(values, "value")
        .groupBy("photo_id", "salt")
        .agg(collect_set("value").alias("values"))
        .join(hot_keys.replicate(photos), ["photo_id", "salt"])
        .select(*photos.columns, explode("values").alias("value"))
    )


def join_distinct_tags(tags: DataFrame, photos: DataFrame) -> DataFrame:
    """Join `photos` to their distinct `tag` values, including out-of-vocabulary tags."""
    values = tags.filter("tag IS NOT NULL").selectExpr("photo_id", "tag AS value")
    return _join_distinct_values(tags, values, photos).withColumnRenamed("value", "tag")


def join_tag_ids(
    tags: DataFrame, vocabulary: DataFrame, photos: DataFrame
) -> DataFrame:
    """Join `photos` to each occurrence of their vocabulary tags, adding `pos` and `tag_id`."""
    values = with_tag_ids(tags, vocabulary).selectExpr(
        "photo_id", "struct(pos, tag_id) AS value"
    )
    return _join_distinct_values(tags, values, photos).select(
        *photos.columns, "value.*"
    )
