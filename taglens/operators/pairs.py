"""Build (tag, predicted class) pairs for each photo and group them by tag or by class.

A photo has only a few predictions, so the pair count grows linearly with the number of tag uses.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, count, expr, inline

from taglens.defaults import MIN_ENTRIES, PAGE_SIZE
from taglens.operators.archive import predictions_by_photo, join_tag_ids
from taglens.operators.ranking import paginate
from taglens.sources.scratch import broadcast_if_small

TENTHS = range(10)


def archive_pairs(
    tags: DataFrame, scores: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return (photo_id, pos, tag_id, score, class_id) per vocabulary tag use and prediction."""
    joined = join_tag_ids(tags, vocabulary, predictions_by_photo(scores))
    return joined.select("photo_id", "pos", "tag_id", inline("top"))


def upload_pairs(predictions: DataFrame) -> DataFrame:
    """Explode `positions` and `tag_ids` into one row per prediction and tag file line."""
    tag_entries = inline(arrays_zip("positions", "tag_ids")).alias("pos", "tag_id")
    return predictions.select("*", tag_entries).drop("positions", "tag_ids")


def filter_groups_by_size(
    pairs: DataFrame, key: str, min_entries: int = MIN_ENTRIES
) -> DataFrame:
    """Keep `key` groups with more than `min_entries` pairs and add the group size as `n_entries`.

    The output has one row per pair, so large groups never need to be truncated.
    """
    sizes = pairs.groupBy(key).agg(count("*").alias("n_entries"))
    return pairs.join(
        broadcast_if_small(sizes.filter(col("n_entries") > min_entries)), key
    )


def paginate_pairs(
    pairs: DataFrame, key: str, other: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Sort each key's (other, score) pairs ascending and paginate them as two parallel arrays."""
    return paginate(pairs, key, [other, "score"], page_size).selectExpr(
        key,
        "page",
        "group_size AS n_pairs",
        f"items.{other} AS {other}s",
        "items.score AS scores",
    )


def threshold_sweep(pairs: DataFrame, min_entries: int = MIN_ENTRIES) -> DataFrame:
    """Count pairs, photos and groups above each score threshold (0.0, 0.1, ...) in one pass."""
    keys = ["photo_id", "class_id", "tag_id"]
    counts_by_key = pairs.groupingSets([[key] for key in keys], *keys).agg(
        *(
            expr(f"count_if(score > {tenths} / 10) AS above_{tenths}")
            for tenths in TENTHS
        )
    )
    row_exprs = (
        f"""named_struct(
            'tenths', {tenths},
            'n_pairs', coalesce(sum(above_{tenths}) FILTER (WHERE class_id IS NOT NULL), 0),
            'n_photos', count_if(photo_id IS NOT NULL AND above_{tenths} > 0),
            'n_class_groups', count_if(class_id IS NOT NULL AND above_{tenths} > {min_entries}),
            'n_tag_groups', count_if(tag_id IS NOT NULL AND above_{tenths} > {min_entries}))"""
        for tenths in TENTHS
    )
    return counts_by_key.selectExpr(f"inline(array({', '.join(row_exprs)}))")
