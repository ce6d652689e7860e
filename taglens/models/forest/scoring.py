"""Batch scoring and evaluation of multiple trained forests in a single pass.

`rows` has the columns in `blocks.COLUMNS`; `blocks` is the output of `cached_blocks` on those rows.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from taglens.functions import metrics
from taglens.functions.batches import rebatch
from taglens.models.blocks import ROWS_PER_BLOCK, Block, unpack_blocks
from taglens.models.forest.routing import (
    count_votes,
    predict_probabilities,
    route_to_leaves,
)
from taglens.models.forest.trees import Forest, extract_leaf_rules
from taglens.operators.features import label_one_vs_rest

PREDICTION_SCHEMA = (
    "target bigint, is_test boolean, votes int, prediction double, probability double"
)

COUNT_COLUMNS = ("n_observations", "n_positive", "n_train", *metrics.OUTCOMES)


def _is_majority(votes: np.ndarray, forest: Forest) -> np.ndarray:
    return votes > len(forest.trees) // 2


def predict(
    rows: DataFrame, forests: Sequence[Forest], width: int, keep_features: bool = False
) -> DataFrame:
    """Return one row per input row and forest, with `label` and the `PREDICTION_SCHEMA` columns.

    `prediction` is the majority vote, or 0 on a tie. A forest without trees has null `prediction`
    and `votes`, and a `probability` of 0. Set `keep_features` to retain `score` and `tag_ids`.
    """
    passthrough_schema = rows.drop(
        "ticket", *(() if keep_features else ("score", "tag_ids"))
    ).schema

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, ROWS_PER_BLOCK):
            block = Block.index(batch, width)
            for forest in forests:
                votes = np.ma.array(
                    count_votes(block, forest), np.int32, mask=not forest.trees
                )
                predictions = {
                    "target": pa.repeat(forest.target, batch.num_rows),
                    "is_test": forest.holdout.test_mask(block.tickets),
                    "votes": votes,
                    "prediction": _is_majority(votes, forest).astype(float),
                    "probability": predict_probabilities(block, forest),
                }
                yield pa.record_batch(
                    {name: batch[name] for name in passthrough_schema.names}
                    | predictions
                )

    scored_df = rows.mapInArrow(
        predict_batches, f"{passthrough_schema.toDDL()}, {PREDICTION_SCHEMA}"
    )
    return scored_df.withColumn("label", label_one_vs_rest(col("target")))


def holdout_cases(predictions: DataFrame) -> DataFrame:
    """Select the non-null holdout predictions from `predict` for `operators.evaluation`."""
    return predictions.filter("is_test AND prediction IS NOT NULL").selectExpr(
        "target AS class_id", "prediction", "probability", "label"
    )


def leaf_rules(blocks: DataFrame, forests: Sequence[Forest]) -> DataFrame:
    """Join `trees.extract_leaf_rules` to per-leaf row and positive counts, including test rows."""
    join_keys = ["target", "tree", "leaf"]
    count_cols = ["n_observations", "n_positive"]
    trees = [
        (forest.target, *indexed_tree)
        for forest in forests
        for indexed_tree in enumerate(forest.trees)
    ]

    def count_leaf_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in unpack_blocks(batches):
            for target, tree_index, tree in trees:
                leaf_indices = route_to_leaves(block, tree)
                n_rows = np.bincount(leaf_indices)
                positives = np.bincount(
                    leaf_indices[block.class_ids == target], None, len(n_rows)
                )
                leaf = np.arange(len(n_rows))
                key_arrays = (
                    np.full_like(leaf, target),
                    np.full_like(leaf, tree_index),
                    leaf,
                )
                yield pa.record_batch(
                    [*key_arrays, n_rows, positives], join_keys + count_cols
                )

    counts_df = (
        blocks.mapInArrow(
            count_leaf_rows,
            ", ".join(f"{name} bigint" for name in join_keys + count_cols),
        )
        .groupBy(join_keys)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    return (
        extract_leaf_rules(blocks.sparkSession, forests)
        .join(counts_df, join_keys, "left")
        .fillna(0)
    )


def _count_outcomes(block: Block, forest: Forest) -> list[int]:
    """Compute the `COUNT_COLUMNS` values for one block."""
    is_test = forest.holdout.test_mask(block.tickets)
    predicted_positive = is_test & _is_majority(count_votes(block, forest), forest)
    positive_rows = block.rows_of_class(forest.target)
    counts = [len(block), len(positive_rows), len(block) - np.count_nonzero(is_test)]
    for mask in (predicted_positive, is_test & ~predicted_positive):
        n_positive = np.count_nonzero(mask.take(positive_rows))
        counts += [n_positive, np.count_nonzero(mask) - n_positive]
    return counts


def evaluate_forests(blocks: DataFrame, forests: Sequence[Forest]) -> DataFrame:
    """Return each forest's row counts, plus confusion counts and AUC metrics on its own holdout.

    `forest` is the index in `forests` and `class_id` is its target. A forest without trees has
    null confusion counts and AUC metrics.
    """
    metadata = {
        "forest": pa.array(range(len(forests)), pa.int32()),
        "class_id": pa.array([forest.target for forest in forests], pa.int64()),
        "is_trained": pa.array([bool(forest.trees) for forest in forests], pa.bool_()),
    }

    def sum_outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(forests), len(COUNT_COLUMNS)), np.int64)
        for block in unpack_blocks(batches):
            for forest, forest_totals in zip(forests, totals):
                forest_totals += _count_outcomes(block, forest)
        yield pa.record_batch({**metadata, **dict(zip(COUNT_COLUMNS, totals.T))})

    # Union with zero counts so that every forest has a row even if the input is empty.
    zeros_df = blocks.sparkSession.createDataFrame(
        pa.Table.from_batches(sum_outcomes(iter([])))
    ).coalesce(1)
    masked_outcomes = {
        name: when(col("is_trained"), col(name)) for name in metrics.OUTCOMES
    }
    return (
        blocks.mapInArrow(sum_outcomes, zeros_df.schema)
        .unionByName(zeros_df)
        .groupBy(*metadata)
        .agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))
        .withColumns(masked_outcomes)
        .withColumns(metrics.areas())
        .drop("is_trained")
    )
