"""Tag usage and vocabulary coverage statistics for the archive."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    when,
)

from taglens.defaults import VOCAB_SIZE
from taglens.functions.batches import rebatch
from taglens.functions.dates import utc_month
from taglens.functions.tag_index import index_tags
from taglens.operators.archive import tag_uses
from taglens.operators.ranking import number_rows, top_per_group
from taglens.operators.vocabulary import count_tags, look_up_tags

POSITION_BITS = 64
PHOTOS_PER_CHUNK = 500_000


def _with_rank(counts: DataFrame) -> DataFrame:
    ranked = number_rows(counts, [], [desc("n"), "tag"])
    return ranked.withColumnRenamed("position", "rank").drop("group_size")


def rank_all_tags(tags: DataFrame) -> DataFrame:
    """Return (tag, n, n_photos, rank) for every tag, with a 0-based rank in vocabulary order.

    A tag's positions in a photo are aggregated into a bitmask, so one shuffle both deduplicates
    rows and finds distinct photos. The few positions that overflow the mask are counted separately.
    """
    position_mask = f"bit_or(if(pos < {POSITION_BITS}, shiftleft(1L, pos), 0))"
    bitmask_counts = (
        tags.filter("tag IS NOT NULL")
        .groupBy("photo_id", "tag")
        .agg(expr(f"bit_count({position_mask}) AS n"))
        .selectExpr("tag", "n", "1 AS n_photos")
    )
    overflow_counts = tag_uses(tags.filter(f"pos >= {POSITION_BITS}")).selectExpr(
        "tag", "1", "0"
    )
    sums = (F.sum(name).alias(name) for name in ("n", "n_photos"))
    return _with_rank(bitmask_counts.union(overflow_counts).groupBy("tag").agg(*sums))


def frequency_spectrum(tags: DataFrame) -> DataFrame:
    """Return the tag count, first rank and cumulative share of uses for each tag frequency `n`.

    N uses yield fewer than sqrt(2N) distinct values of `n`, so an unpartitioned window is safe.
    """
    spectrum = count_tags(tag_uses(tags)).groupBy("n").agg(count("*").alias("n_tags"))
    return spectrum.selectExpr(
        "n",
        "n_tags",
        "sum(n_tags) OVER (ORDER BY n DESC) - n_tags AS first_rank",
        "sum(n * n_tags) OVER (ORDER BY n DESC) / sum(n * n_tags) OVER () AS cumulative_share",
    )


def vocabulary_coverage(tags: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Compute the coverage of tag uses and photos for each vocabulary size.

    Each tag and photo is counted once, under its *tier*: the smallest size that covers it.
    """
    tier = coalesce(*(when(col("rank") < size, size) for size in sorted(sizes)))
    ranked = _with_rank(count_tags(tag_uses(tags))).withColumn("tier", tier)
    tag_tiers = ranked.groupBy("tier").agg(
        count("*").alias("n_tags"),
        F.min("n").alias("min_n"),
        F.sum("n").alias("n_rows"),
    )
    largest_vocabulary = ranked.filter(col("rank") < max(sizes))
    photo_tiers = (
        look_up_tags(tags.filter("tag IS NOT NULL"), largest_vocabulary, "tier", "left")
        .groupBy("photo_id")
        .agg(F.min("tier").alias("tier"))
        .groupBy("tier")
        .agg(count("*").alias("n_photos"))
    )

    def build_row_expr(size: int) -> str:
        tier_filter = f"FILTER (WHERE tier <= {size})"
        return f"""named_struct(
            'vocab_size', {size},
            'n_tags', coalesce(sum(n_tags) {tier_filter}, 0),
            'min_n', min(min_n) {tier_filter},
            'n_rows', coalesce(sum(n_rows) {tier_filter}, 0),
            'n_photos', coalesce(sum(n_photos) {tier_filter}, 0),
            'row_share', sum(n_rows) {tier_filter} / sum(n_rows),
            'photo_share', sum(n_photos) {tier_filter} / sum(n_photos))"""

    tiers = tag_tiers.unionByName(photo_tiers, allowMissingColumns=True)
    return tiers.selectExpr(f"inline(array({', '.join(map(build_row_expr, sizes))}))")


def monthly_drift(tags: DataFrame, vocab_size: int = VOCAB_SIZE) -> DataFrame:
    """Measure how well the previous month's vocabulary covers each UTC month's tag uses."""
    uses = tag_uses(
        tags.filter("tagged_at IS NOT NULL"), utc_month("tagged_at").alias("month")
    )
    counts = uses.groupBy("month", "tag").agg(count("*").alias("n"))
    vocabularies = top_per_group(counts, ["month"], [desc("n"), "tag"], vocab_size)
    # Emit each vocabulary twice: as current for its own month and as previous for the next.
    membership = (
        vocabularies.withColumn("age", explode(lit([0, 1])))
        .groupBy(add_months("month", "age").alias("month"), "tag")
        .agg(
            expr("bool_or(age = 0) AS is_current"),
            expr("bool_or(age = 1) AS is_previous"),
        )
    )
    return (
        counts.join(membership, ["month", "tag"], "full")
        .groupBy("month")
        .agg(
            F.sum("n").alias("n_rows"),
            count_if("is_current").alias("n_tags"),
            expr("sum(bigint(is_current)) FILTER (WHERE is_previous) AS n_kept"),
            expr(
                "sum(coalesce(n, 0)) FILTER (WHERE is_previous) / sum(n) AS previous_coverage"
            ),
        )
        .filter("n_rows > 0")
    )


def _count_cooccurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count co-occurrences of tag id pairs (a, b) with a <= b in each chunk of photos."""
    for chunk in rebatch(batches, PHOTOS_PER_CHUNK):
        index = index_tags(chunk["tag_ids"])
        pair_counts = [np.empty((3, 0), np.int64)]
        for tag_id in range(index.width):
            cooccurring_ids, _ = index.tags_of(index.rows_with(tag_id))
            counts = np.bincount(cooccurring_ids)[: tag_id + 1]
            (other_ids,) = counts.nonzero()
            pair_counts.append(
                [other_ids, np.full_like(other_ids, tag_id), counts[other_ids]]
            )
        yield pa.record_batch(list(np.hstack(pair_counts)), ["a", "b", "n"])


def cooccurrence(tag_sets: DataFrame, min_photos: int = 1) -> DataFrame:
    """Return vocabulary tag pairs found on more than `min_photos` photos, with their Jaccard index.

    Exploding pairs per photo would be expensive for photos with hundreds of tags. Instead, each
    chunk of photos is pre-aggregated map-side into at most one row per tag pair. Self-pairs provide
    each tag's own count.
    """
    counts = (
        tag_sets.select("tag_ids")
        .mapInArrow(_count_cooccurrences, "a bigint, b bigint, n bigint")
        .groupBy(expr("int(a) AS tag_id_a"), expr("int(b) AS tag_id_b"))
        .agg(F.sum("n").alias("n_both"))
        .filter(col("n_both") > min_photos)
    )
    return (
        counts.withColumn("n_a", F.max("n_both").over(Window.partitionBy("tag_id_a")))
        .withColumn("n_b", F.max("n_both").over(Window.partitionBy("tag_id_b")))
        .filter("tag_id_a < tag_id_b")
        .withColumn("jaccard", expr("n_both / (n_a + n_b - n_both)"))
    )
