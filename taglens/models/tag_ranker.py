"""A model that ranks tags from the classifier's full score vector.

The scores are treated as class probabilities. Training estimates P(tag | class) from soft counts,
weighting each photo by its score for the class. The probability of a tag for a photo is then the
score-weighted sum over all classes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from taglens.functions.batches import (
    explode_lists,
    list_lengths,
    rows_to_lists,
    slices,
    top_k_columns,
)
from taglens.operators.tag_blocks import (
    top_k_across_blocks,
    block_column_indices,
    tag_blocks,
)
from taglens.sources.scratch import materialize, release

PHOTOS_PER_BATCH = 512

# Maximum number of class-by-tag matrix cells that a task holds at a time: 64 MB of doubles.
MAX_MATRIX_CELLS = 8_000_000

# Probabilities are rounded before ranking so that summation order cannot affect the result.
RANK_DECIMALS = 12


def _score_matrix(vectors: pa.ListArray, min_classes: int) -> np.ndarray:
    """Convert score vectors to a dense matrix, filling null and missing elements with 0."""
    lengths = list_lengths(vectors)
    matrix = np.zeros((len(vectors), max(min_classes, lengths.max())))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().fill_null(
        0
    )
    return matrix


def _fit_tag_probabilities(
    photos: DataFrame, block: range, prior_photos: float
) -> np.ndarray:
    """Estimate one block of the class-by-tag probability matrix from `scores` and `tag_ids`."""
    block_size = len(block)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column is a dummy tag set on every photo, so it holds the weighted photo count.
        counts = np.zeros((0, block_size + 1))
        for batch in slices(batches, PHOTOS_PER_BATCH):
            has_tag = np.zeros((batch.num_rows, block_size + 1))
            has_tag[explode_lists(batch["tag_ids"])] = has_tag[:, -1] = 1
            updated_counts = _score_matrix(batch["scores"], len(counts)).T @ has_tag
            updated_counts[: len(counts)] += counts
            counts = updated_counts
        yield pa.record_batch(
            {"class_id": np.arange(len(counts)), "counts": rows_to_lists(counts)}
        )

    totals = (
        photos.select("scores", block_column_indices(block, "tag_ids").alias("tag_ids"))
        .mapInArrow(count_partition, "class_id bigint, counts array<double>")
        .groupBy("class_id")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector(col("counts")))).alias(
                "counts"
            )
        )
    )
    flat_counts = (
        totals.toArrow().sort_by("class_id")["counts"].combine_chunks().flatten()
    )
    counts = flat_counts.to_numpy().reshape(-1, block_size + 1)
    if counts.any():
        counts = counts + prior_photos * counts.sum(axis=0) / counts[:, -1].sum()
        counts = counts / counts[:, -1:]
    return counts[:, :-1]


def _rank_tags(
    photos: DataFrame, tag_probs: np.ndarray, block: range, k: int
) -> DataFrame:
    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, PHOTOS_PER_BATCH):
            scores = _score_matrix(batch["scores"], len(tag_probs))[:, : len(tag_probs)]
            photo_probs = (scores @ tag_probs).round(RANK_DECIMALS)
            top_indices = top_k_columns(photo_probs, k)
            row_indices, rank_indices = np.indices(top_indices.shape).reshape(2, -1)
            yield (
                batch.drop_columns("scores")
                .take(row_indices)
                .append_column("rank", pa.array(rank_indices + 1, pa.int32()))
                .append_column(
                    "tag_id", pa.array(block.start + top_indices.ravel(), pa.int32())
                )
                .append_column(
                    "chance", pa.array(photo_probs[row_indices, top_indices.ravel()])
                )
            )

    schema = (
        f"{photos.drop('scores').schema.toDDL()}, rank int, tag_id int, chance double"
    )
    return photos.mapInArrow(rank_partition, schema)


def predict_tags(
    photos: DataFrame, n_tags: int, n_classes: int, k: int, prior_photos: float = 1.0
) -> DataFrame:
    """Train on the photos marked `is_train` and predict the top `k` tags for every photo.

    `photos` must have `photo_id`, `tag_ids` and up to `n_classes` `scores`. The result has one row
    per photo and `rank`, with the scores replaced by `tag_id` and its probability, `chance`. Ties
    go to the lower tag id. Each class is smoothed with a prior of `prior_photos` average photos,
    which stabilises estimates for rare classes. Tags are fitted and ranked in blocks, so the
    vocabulary can be of any size.
    """
    blocks = tag_blocks(n_tags, max(n_classes, PHOTOS_PER_BATCH), MAX_MATRIX_CELLS)
    materialized = [materialize(photos)] if blocks[1:] else []
    (df,) = materialized or [photos]

    def fit_and_rank(block: range) -> DataFrame:
        return _rank_tags(
            df,
            _fit_tag_probabilities(df.filter("is_train"), block, prior_photos),
            block,
            k,
        )

    predictions = top_k_across_blocks(
        blocks, fit_and_rank, [desc("chance"), "tag_id"], k
    )
    release(*materialized)
    return predictions
