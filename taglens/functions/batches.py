"""Executor-side helpers for Arrow batches and NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Number of doubles per block, small enough to stay in the CPU cache across multiple passes.
CELLS_IN_CACHE = 32_000

# Sparse rows per block. A small block references few matrix rows, so the product can skip the rest.
ROWS_PER_PRODUCT = 16


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into non-empty batches of `batch_size`. Only the last may be smaller."""
    buffer: list[pa.RecordBatch] = []
    rows_needed = batch_size
    for batch in batches:
        while batch.num_rows >= rows_needed:
            yield pa.concat_batches([*buffer, batch.slice(0, rows_needed)])
            batch = batch.slice(rows_needed)
            buffer = []
            rows_needed = batch_size
        if batch.num_rows:
            buffer.append(batch)
            rows_needed -= batch.num_rows
    if buffer:
        yield pa.concat_batches(buffer)


def slices(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch into zero-copy slices of at most `max_rows` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return lists.value_lengths().fill_null(0).to_numpy()


def explode_lists(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Return the row index and value of every list element."""
    return np.repeat(np.arange(len(lists)), list_lengths(lists)), lists.flatten()


def to_lists(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.cumulative_sum(lengths, include_initial=True), values
    )


def rows_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def sparse_product(
    lengths: np.ndarray, columns: np.ndarray, weights: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Multiply a sparse matrix, given as row lengths and flattened entries, by a dense matrix."""
    rows = np.arange(len(lengths)).repeat(lengths)
    offsets = np.cumulative_sum(lengths, include_initial=True)
    product = np.empty((len(lengths), matrix.shape[1]))
    for start in range(0, len(lengths), ROWS_PER_PRODUCT):
        stop = min(start + ROWS_PER_PRODUCT, len(lengths))
        entries = slice(offsets[start], offsets[stop])
        (active_cols,) = np.bincount(columns[entries]).nonzero()
        block = np.zeros((stop - start, len(active_cols)))
        block[rows[entries] - start, active_cols.searchsorted(columns[entries])] = (
            weights[entries]
        )
        np.matmul(block, matrix.take(active_cols, axis=0), out=product[start:stop])
    return product


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities that sum to 1."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def top_k_columns(matrix: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's `k` largest finite values, largest first.

    Ties are broken by the lowest column index.
    """
    remaining = np.array(matrix, order="C")
    rows = np.arange(len(matrix))
    top = np.empty((len(matrix), min(k, matrix.shape[1])), dtype=np.intp)
    for rank in range(top.shape[1]):
        top[:, rank] = remaining.argmax(axis=1)
        remaining[rows, top[:, rank]] = -np.inf
    return top


def top_k_positive(matrix: np.ndarray, k: int, decimals: int) -> tuple[np.ndarray, ...]:
    """Return (row, rank, column) arrays for each row's `k` largest positive values.

    Values are rounded to `decimals` places so that floating-point summation order cannot affect
    the ranking. Ties are broken by the lowest column index.
    """
    top = np.empty((len(matrix), min(k, matrix.shape[1])), dtype=np.intp)
    step = max(1, CELLS_IN_CACHE // max(1, matrix.shape[1]))
    for start in range(0, len(matrix), step):
        block = np.ascontiguousarray(matrix[start : start + step])
        # The last term ranks tiny positive values above the zeros they would tie after rounding.
        top[start : start + step] = top_k_columns(
            np.rint(block * 10**decimals) + (block > 0), k
        )
    row, rank = np.nonzero(np.take_along_axis(matrix, top, axis=1) > 0)
    return row, rank, top[row, rank]
