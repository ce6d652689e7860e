"""Suggest tags for a photo based on the tags that co-occur with its predicted classes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, rint

from taglens.defaults import MIN_DISPLAY_SCORE
from taglens.functions.batches import (
    explode_lists,
    list_lengths,
    slices,
    sparse_product,
    top_k_positive,
)
from taglens.operators.archive import predictions_by_photo, tag_sets, with_total_marker
from taglens.operators.tag_blocks import (
    top_k_across_blocks,
    block_column_indices,
    tag_blocks,
)
from taglens.sources.scratch import materialize, materialize_with_metrics, release

SUGGESTION_SCHEMA = "photo_id bigint, rank int, tag_id int, strength double"

# Round strengths when ranking so that floating-point summation order cannot affect ranks.
RANK_DECIMALS = 9

# Maximum size of the class-by-tag matrix block sent to each task: 64 MB of doubles.
MAX_MATRIX_CELLS = 8_000_000

PHOTOS_PER_BATCH = 1024


def _tag_shares(photos: DataFrame) -> DataFrame:
    """Return (class_id, tag_id, share): each tag's share of the tagged photos with that top class.

    Each class also has a total row with a null `tag_id`, representing all of its photos.
    """
    return (
        photos.select("class_id", explode(with_total_marker("tag_ids")).alias("tag_id"))
        .groupBy("class_id", "tag_id")
        .agg(count("*").alias("n"))
        .withColumn("share", col("n") / F.max("n").over(Window.partitionBy("class_id")))
        .drop("n")
    )


def _rank_tags(photos: DataFrame, shares: DataFrame, block: range, k: int) -> DataFrame:
    """Rank a block's tags for each photo by a weighted sum of share matrix rows, with no shuffle."""
    cells = shares.filter(col("tag_id").between(block.start, block.stop - 1)).toArrow()
    class_ids = cells["class_id"].unique().sort()
    # Classes with no shares in this block map to an extra row of zeros.
    matrix = np.zeros((len(class_ids) + 1, len(block)))
    rows = pc.index_in(cells["class_id"], class_ids)
    columns = cells["tag_id"].to_numpy()
    matrix[rows.to_numpy(), columns - block.start] = cells["share"].to_numpy()

    def rank_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores, classes = batch["shown"].flatten().flatten()
        rows = pc.index_in(classes, class_ids).fill_null(len(class_ids)).to_numpy()
        strengths = sparse_product(
            list_lengths(batch["shown"]), rows, scores.to_numpy(), matrix
        )
        strengths[explode_lists(batch["tag_ids"])] = 0
        photo_idx, rank_idx, tag_idx = top_k_positive(strengths, k, RANK_DECIMALS)
        return pa.record_batch(
            {
                "photo_id": batch["photo_id"].take(photo_idx),
                "rank": (rank_idx + 1).astype(np.int32),
                "tag_id": (block.start + tag_idx).astype(np.int32),
                "strength": strengths[photo_idx, tag_idx],
            }
        )

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(rank_batch, slices(batches, PHOTOS_PER_BATCH))

    block_input = photos.withColumn("tag_ids", block_column_indices(block, "tag_ids"))
    return block_input.mapInArrow(rank_partition, SUGGESTION_SCHEMA)


def suggest_tags(
    tags: DataFrame,
    scores: DataFrame,
    vocabulary: DataFrame,
    vocab_size: int,
    k: int,
    min_score: float = MIN_DISPLAY_SCORE,
) -> DataFrame:
    """Return (photo_id, rank, tag_id, strength) for the top `k` vocabulary tags each photo lacks.

    Strength is the sum of score * share over the photo's classes scoring above `min_score`, where
    share is the fraction of the class's photos that have the tag. Any vocabulary size is supported:
    the photos are scanned once per `MAX_MATRIX_CELLS` cells of the class-by-tag matrix.
    """
    photos = materialize(
        predictions_by_photo(scores)
        .join(tag_sets(tags, vocabulary, keep_empty=True), "photo_id", "left")
        .select(
            "photo_id",
            "tag_ids",
            expr("top[0].class_id AS class_id"),
            F.filter("top", lambda entry: entry["score"] > min_score).alias("shown"),
        )
    )
    shares, n_classes = materialize_with_metrics(
        _tag_shares(photos), "count_if(tag_id IS NULL)"
    )
    eligible_photos = photos.filter("size(shown) > 0").drop("class_id")
    suggestions = top_k_across_blocks(
        tag_blocks(vocab_size, n_classes, MAX_MATRIX_CELLS),
        lambda block: _rank_tags(eligible_photos, shares, block, k),
        [rint(col("strength") * 10**RANK_DECIMALS).desc(), "tag_id"],
        k,
    )
    release(shares)
    return suggestions
