"""Per-target logistic regression, as a baseline with one interpretable weight per tag.

`pyspark.ml` scales each feature by its standard deviation. For rare tags, this makes the
regularised problem so ill-conditioned that it takes about fifty passes per target and may still not
converge. Preconditioning with the Hessian diagonal takes about eight passes, shared by all targets.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from taglens.models.blocks import Block, cached_blocks, unpack_blocks
from taglens.sources.scratch import create_literal_df

# The intercept is the last weight, and has this tag ID in the result.
INTERCEPT = -1

SUMS_SCHEMA = (
    "target bigint, place bigint, loss double, gradient double, curvature double"
)

MAX_PASSES = 300

# Maximum update to any weight per step, because the curvature estimate is only valid locally.
MAX_STEP = 4.0


class ObjectivePoint(NamedTuple):
    """The loss, gradient and Hessian diagonal (`curvature`) at a given weight vector."""

    weights: np.ndarray
    loss: float
    gradient: np.ndarray
    curvature: np.ndarray


def _block_loss_and_derivatives(
    block: Block, target: int, weights: np.ndarray
) -> np.ndarray:
    """Return a block's loss (stored at the intercept index), gradient and curvature per weight."""
    rows = np.arange(len(block)).repeat(np.diff(block.row_starts))
    logits = weights[INTERCEPT] + block.scores * np.bincount(
        rows, weights[block.tags], len(block)
    )
    is_positive = block.class_ids == target
    softplus = np.logaddexp(0, logits)
    probs = np.exp(logits - softplus)

    def sum_by_weight(terms: np.ndarray, power: int) -> np.ndarray:
        tag_sums = np.bincount(
            block.tags, (terms * block.scores**power)[rows], block.width
        )
        return np.append(tag_sums, terms.sum())

    loss = np.append(np.zeros(block.width), (softplus - is_positive * logits).sum())
    return np.array(
        [
            loss,
            sum_by_weight(probs - is_positive, 1),
            sum_by_weight(probs - probs**2, 2),
        ]
    )


def _aggregate_loss_and_derivatives(
    blocks: DataFrame, trial_weights: Mapping[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Sum `_block_loss_and_derivatives` over all blocks for every target in one pass."""
    sum_cols = ["loss", "gradient", "curvature"]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in unpack_blocks(batches):
            for target, weights in trial_weights.items():
                keys = {
                    "target": np.full(len(weights), target),
                    "place": np.arange(len(weights)),
                }
                yield pa.record_batch(
                    keys
                    | dict(
                        zip(
                            sum_cols,
                            _block_loss_and_derivatives(block, target, weights),
                        )
                    )
                )

    totals = (
        blocks.mapInArrow(compute_partial_sums, SUMS_SCHEMA)
        .groupBy("target", "place")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .toArrow()
        .sort_by([("target", "ascending"), ("place", "ascending")])
    )
    return dict(
        zip(
            sorted(trial_weights),
            np.hsplit(np.array(totals.select(sum_cols).columns), len(trial_weights)),
        )
    )


def _lbfgs_step(history: Sequence[ObjectivePoint]) -> np.ndarray:
    """Return the weights after one L-BFGS step from the latest point in `history`."""
    deltas = [
        (b.weights - a.weights, b.gradient - a.gradient)
        for a, b in zip(history, history[1:])
    ]
    step, alphas = history[-1].gradient.copy(), []
    for weight_delta, grad_delta in reversed(deltas):
        alphas.append(weight_delta @ step / (weight_delta @ grad_delta))
        step -= alphas[-1] * grad_delta
    step /= history[-1].curvature
    for (weight_delta, grad_delta), alpha in zip(deltas, reversed(alphas)):
        step += weight_delta * (alpha - grad_delta @ step / (weight_delta @ grad_delta))
    return history[-1].weights - step * min(1, MAX_STEP / np.abs(step).max())


def _optimise_weights(
    blocks: DataFrame,
    trial_weights: dict[int, np.ndarray],
    n_rows: int,
    penalties: np.ndarray,
    tolerance: float,
) -> dict[int, np.ndarray]:
    """Optimise each target's weights until the gradient's max norm is within `tolerance`."""
    histories: dict[int, list[ObjectivePoint]] = {
        target: [] for target in trial_weights
    }
    fitted_weights = {}
    for _ in range(MAX_PASSES):
        if not trial_weights:
            return fitted_weights
        for target, sums in _aggregate_loss_and_derivatives(
            blocks, trial_weights
        ).items():
            weights = trial_weights.pop(target)
            history = histories[target]
            losses, gradient, curvature = sums / n_rows
            point = ObjectivePoint(
                weights,
                losses.sum() + penalties @ weights**2,
                gradient + 2 * penalties * weights,
                curvature + 2 * penalties,
            )
            if np.abs(point.gradient).max() <= tolerance:
                fitted_weights[target] = weights
            elif history and point.loss >= history[-1].loss:
                trial_weights[target] = (weights + history[-1].weights) / 2
            else:
                history.append(point)
                trial_weights[target] = _lbfgs_step(history)
    raise ArithmeticError(
        f"No optimum within {MAX_PASSES} passes for the targets {list(trial_weights)}"
    )


def fit_linear_models(
    rows: DataFrame,
    targets: Sequence[int],
    width: int,
    penalty: float = 5e-5,
    tolerance: float = 5e-6,
) -> DataFrame:
    """Fit a logistic model per target on stored observations and return (target, tag_id, weight).

    Each model minimises the mean log loss on unscaled features plus `penalty` times the sum of the
    squared tag weights (L2 regularisation). Targets that lack either label are skipped.
    """
    n_rows, *n_positives = rows.agg(
        count("*"), *(count_if(col("class_id") == target) for target in targets)
    ).first()
    initial_weights = {
        target: np.append(np.zeros(width), np.log(n / (n_rows - n)))
        for target, n in zip(targets, n_positives)
        if 0 < n < n_rows
    }
    penalties = np.append(np.full(width, penalty), 0)
    # There is no holdout or random sampling, so a constant split key is sufficient.
    with cached_blocks(rows.withColumn("ticket", lit(0)), width) as blocks:
        fitted_weights = _optimise_weights(
            blocks, initial_weights, n_rows, penalties, tolerance
        )
    weight_rows = (
        {"target": target, "tag_id": tag_id, "weight": weights[tag_id]}
        for target, weights in fitted_weights.items()
        for tag_id in range(INTERCEPT, width)
    )
    return create_literal_df(
        rows.sparkSession, weight_rows, "target bigint, tag_id int, weight double"
    )
