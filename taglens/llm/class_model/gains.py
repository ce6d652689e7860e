"""Corpus log likelihood under a class bigram model, and the gain from reassigning a unit."""

import numpy as np

from taglens.llm.arrays import lengths_to_offsets

# Gains below this threshold are floating-point noise.
MIN_GAIN = 1e-6


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def log_likelihood(bigrams: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log likelihood."""
    return _x_log_x(bigrams).sum() - 2 * _x_log_x(bigrams.sum(axis=1)).sum()


def _segment_row_sums(
    matrix: np.ndarray, rows: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum `matrix[rows]` over consecutive segments of the given `lengths`."""
    order = np.argsort(-lengths)
    starts = lengths_to_offsets(lengths)[order]
    sums = np.zeros((len(lengths), matrix.shape[1]))
    # Sorted longest first, active segments form a prefix. The last one is summed in a single step.
    for offset, n_active in enumerate(
        len(lengths) - np.bincount(lengths).cumsum()[:-1]
    ):
        if n_active == 1:
            sums[0] += matrix[rows[starts[0] + offset : starts[0] + lengths.max()]].sum(
                axis=0
            )
            break
        sums[:n_active] += matrix.take(rows.take(starts[:n_active] + offset), axis=0)
    return sums.take(np.argsort(order), axis=0)


def _gains_off_diagonal(
    matrix: np.ndarray, current: np.ndarray, side: np.ndarray, opposite: np.ndarray
) -> np.ndarray:
    """Compute per-class gains from neighbours on one side, whose classes index `matrix` rows."""
    current_idx = np.arange(len(current)), current
    cross_class = side.copy()
    cross_class[current_idx] = 0
    unit, other_class = np.nonzero(cross_class > 0)
    n = cross_class[unit, other_class]
    baseline = _x_log_x(matrix)
    # Deduplicate (count, neighbour class) pairs so that each term is computed only once.
    keys, inverse = np.unique(
        n.astype(np.int64) * len(matrix) + other_class, return_inverse=True
    )
    increments, row = np.divmod(keys, len(matrix))
    terms = matrix.take(row, axis=0) + increments[:, None].astype(float)
    terms *= np.log(terms)
    terms -= baseline.take(row, axis=0)
    terms[np.arange(len(row)), row] = 0
    gains = _segment_row_sums(terms, inverse, np.bincount(unit, minlength=len(current)))
    same_class_idx = np.flatnonzero(side[current_idx])
    remaining = matrix[current[same_class_idx]] - opposite[same_class_idx]
    gains[same_class_idx] += _x_log_x(
        remaining + side[current_idx][same_class_idx, None]
    ) - _x_log_x(remaining)
    source_idx = other_class, current[unit]
    gains[current_idx] = np.bincount(
        unit, baseline[source_idx] - _x_log_x(matrix[source_idx] - n), len(current)
    )
    return gains


def move_gains(
    bigrams: np.ndarray,
    current: np.ndarray | int,
    before: np.ndarray,
    after: np.ndarray,
    n_doubled: np.ndarray | float,
) -> np.ndarray:
    """Return the log likelihood change from moving a unit from its `current` class to each class.

    `before` and `after` count its other neighbours by class; `n_doubled` counts self-transitions.
    Accepts multiple units, one per row, and scores each with all other units held fixed.
    """
    shape = after.shape
    current, n_doubled = np.atleast_1d(current, n_doubled)
    before, after = np.atleast_2d(before, after)
    current_idx = np.arange(len(current)), current

    def compute_delta(totals: np.ndarray, unit_counts: np.ndarray) -> np.ndarray:
        baseline = _x_log_x(totals)
        unit_counts = np.broadcast_to(unit_counts, after.shape)
        delta = _x_log_x(totals + unit_counts) - baseline
        delta[current_idx] = baseline[current] - _x_log_x(
            totals[current] - unit_counts[current_idx]
        )
        return delta

    gains = compute_delta(bigrams.diagonal(), before + after + n_doubled[:, None])
    gains -= 2 * compute_delta(
        bigrams.sum(axis=1), (after.sum(axis=1) + n_doubled)[:, None]
    )
    gains += _gains_off_diagonal(bigrams, current, before, after)
    gains += _gains_off_diagonal(bigrams.T.copy(), current, after, before)
    return (gains - gains[current_idx][:, None]).reshape(shape)


def best_classes(
    bigrams: np.ndarray, current: np.ndarray, *counts: np.ndarray
) -> np.ndarray:
    """Return each unit's best class by `move_gains`. Class 0 is reserved for the text boundary.

    A unit keeps its class unless the gain exceeds `MIN_GAIN`. Ties go to the lowest class ID.
    """
    gains = move_gains(bigrams, current, *counts)[:, 1:]
    return np.where(gains.max(axis=1) > MIN_GAIN, 1 + gains.argmax(axis=1), current)
