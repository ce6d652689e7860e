"""Executor-side distance computations for points stored as parallel `dims` and `weights` arrays.

Dense points may omit the `dims` column, in which case dimensions are numbered from 1.
"""

import itertools
from collections.abc import Iterable
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from taglens.functions.batches import list_lengths, to_lists, top_k_columns

# Maximum number of points on each side of a comparison tile, regardless of cell size.
TILE_SIZE = 1_024

# Points at or below this density are multiplied using only their stored columns.
SPARSE_DENSITY_THRESHOLD = 1 / 16
FLOATS_IN_CACHE = 100_000

VECTOR_COLUMNS = ["dims", "weights"]

# Query row indices, and the ascending row indices of the candidates to compare them with.
CandidateBlock = tuple[np.ndarray, np.ndarray]


class _DensePoints:
    """Points that share the same dimensions, stored as a dense matrix."""

    def __init__(self, matrix: np.ndarray):
        self.matrix, self.width = matrix, matrix.shape[1]

    def take(self, rows: np.ndarray) -> Self:
        return _DensePoints(self.matrix.take(rows, axis=0))

    def dense(self, dtype: type = np.float64) -> np.ndarray:
        return self.matrix.astype(dtype, copy=False)

    def squares(self) -> np.ndarray:
        return np.vecdot(self.matrix, self.matrix, dtype=float)

    def times(self, matrix: np.ndarray) -> np.ndarray:
        return self.dense(matrix.dtype) @ matrix


class _SparsePoints:
    """Points in a CSR-like layout: per-point entry counts, with flat column and weight arrays."""

    def __init__(
        self, lengths: np.ndarray, columns: np.ndarray, weights: np.ndarray, width=0
    ):
        self.lengths = lengths
        self.columns = columns
        self.weights = weights
        self.width = width
        self.starts = lengths.cumsum() - lengths

    @classmethod
    def of(cls, points: pa.RecordBatch) -> Self:
        lengths = list_lengths(points["weights"])
        weights = points["weights"].flatten().to_numpy()
        if "dims" in points.column_names:
            return cls(lengths, points["dims"].flatten().to_numpy(), weights)
        starts = (lengths.cumsum() - lengths).repeat(lengths)
        return cls(lengths, np.arange(1, len(weights) + 1) - starts, weights)

    def take(self, rows: np.ndarray) -> Self:
        lengths = self.lengths.take(rows)
        entries = (self.starts.take(rows) + lengths - lengths.cumsum()).repeat(lengths)
        entries += np.arange(len(entries))
        return _SparsePoints(
            lengths, self.columns.take(entries), self.weights.take(entries), self.width
        )

    def dense(self, dtype: type = np.float64) -> np.ndarray:
        matrix = np.zeros((len(self.lengths), self.width), dtype)
        row_offsets = self.width * np.arange(len(matrix))
        matrix.reshape(-1)[
            row_offsets.repeat(self.lengths) + self.columns
        ] = self.weights
        return matrix

    def squares(self) -> np.ndarray:
        rows = np.arange(len(self.lengths)).repeat(self.lengths)
        return np.bincount(
            rows, np.square(self.weights, dtype=float), len(self.lengths)
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix. Low-density rows are padded and batched by length."""
        lengths = self.lengths
        is_dense = self.lengths > SPARSE_DENSITY_THRESHOLD * self.width
        products = np.zeros((len(lengths), matrix.shape[1]), matrix.dtype)
        products[is_dense] = (
            self.take(np.flatnonzero(is_dense)).dense(matrix.dtype) @ matrix
        )
        padded_lengths = -(-lengths // 4) * 4 * ~is_dense
        for length in np.unique(padded_lengths[padded_lengths > 0]).tolist():
            (rows,) = (padded_lengths == length).nonzero()
            is_valid = np.arange(length) < lengths[rows, None]
            entries = self.starts[rows, None] + np.arange(length) * is_valid
            columns = self.columns[entries]
            weights = self.weights[entries] * is_valid
            factors = weights.astype(matrix.dtype)[:, None]
            step = FLOATS_IN_CACHE // (length * matrix.shape[1]) + 1
            for block in (
                slice(start, start + step) for start in range(0, len(rows), step)
            ):
                products[rows[block]] = (
                    factors[block] @ matrix.take(columns[block], axis=0)
                )[:, 0]
        return products


def _reindex_dimensions(
    *point_sets: _SparsePoints,
) -> tuple[list[_SparsePoints], np.ndarray]:
    """Reindex the point sets onto the union of their dimensions, and return both."""
    encoded = pa.array(
        np.concatenate([s.columns for s in point_sets])
    ).dictionary_encode()
    dims, inverse = np.unique(encoded.dictionary, return_inverse=True)
    parts = np.split(
        inverse.take(encoded.indices), np.cumsum([len(s.columns) for s in point_sets])
    )
    return [
        _SparsePoints(s.lengths, part, s.weights, len(dims))
        for s, part in zip(point_sets, parts)
    ], dims


def _try_as_dense(*batches: pa.RecordBatch) -> list[_DensePoints] | None:
    """Return dense views if all points have the same dimensions in the same order, else None."""
    width = list_lengths(batches[0]["weights"]).max(initial=0)
    if not width or any((list_lengths(b["weights"]) != width).any() for b in batches):
        return None
    if any("dims" in b.column_names for b in batches):
        dims = [_SparsePoints.of(b).columns.reshape(-1, width) for b in batches]
        if any((batch_dims != dims[0][0]).any() for batch_dims in dims):
            return None
    return [
        _DensePoints(b["weights"].flatten().to_numpy().reshape(-1, width))
        for b in batches
    ]


def as_matrices(*batches: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return one dense matrix per batch, followed by the dimension ids of their shared columns."""
    reindexed, dims = _reindex_dimensions(*map(_SparsePoints.of, batches))
    return *(points.dense() for points in reindexed), dims


def squared_distances(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances, accurate to within `distance_tolerance`."""
    sq_dists = queries @ (-2 * candidates).T
    sq_dists += np.square(queries).sum(axis=1, keepdims=True)
    sq_dists += np.square(candidates).sum(axis=1)
    return sq_dists


def distance_tolerance(candidates: np.ndarray) -> float:
    """Return the rounding tolerance for comparing squared distances to `candidates`."""
    return 1e-10 * (np.square(candidates).sum() or 1)


def find_node_indices(
    queries: pa.RecordBatch, candidates: pa.RecordBatch
) -> np.ndarray:
    """Return the row index of each query's `node` in `candidates`, or -1 if it is absent."""
    return pc.index_in(queries["node"], candidates["node"]).fill_null(-1).to_numpy()


def _prefilter_pairs(
    queries: _DensePoints | _SparsePoints,
    candidates: _DensePoints | _SparsePoints,
    bounds: np.ndarray,
) -> CandidateBlock:
    """Return the query and candidate rows of pairs whose float32 lower bound is within `bounds`."""
    float32_info = np.finfo(np.float32)
    safety_factor = 1 - 2 * (candidates.width + 4) * float(float32_info.eps)
    lower_bounds = queries.times(
        np.multiply(candidates.dense(np.float32).T, -2, order="C")
    )
    lower_bounds += np.float32(safety_factor * candidates.squares())
    is_pruned = (
        lower_bounds
        > np.float32(bounds - safety_factor * queries.squares() + float32_info.tiny)[
            :, None
        ]
    )
    return np.flatnonzero(~is_pruned.all(axis=1)), np.flatnonzero(
        ~is_pruned.all(axis=0)
    )


def _split_into_tiles(rows: np.ndarray) -> list[np.ndarray]:
    return [rows[start : start + TILE_SIZE] for start in range(0, len(rows), TILE_SIZE)]


def find_k_nearest(
    queries: pa.RecordBatch,
    candidates: pa.RecordBatch,
    k: int,
    blocks: Iterable[CandidateBlock] | None = None,
    bounds: np.ndarray | float = np.inf,
) -> pa.RecordBatch:
    """Find the `k` nearest neighbours of each query among its candidates.

    Returns (node, found), where `found` is a list of (squared, neighbour) structs. `blocks` limits
    which pairs are compared; the default is all pairs. Candidates whose squared distance exceeds
    the query's bound may be omitted. Self-matches are excluded.
    """
    if blocks is None:
        blocks = [(np.arange(len(queries)), np.arange(len(candidates)))]
    self_indices = find_node_indices(queries, candidates)
    bounds = np.full(len(queries), bounds)
    best_sq_dists = np.full((len(queries), k), np.inf)
    best_indices = np.zeros((len(queries), k), np.intp)
    dense_sets = _try_as_dense(queries, candidates)
    point_sets = dense_sets or [_SparsePoints.of(queries), _SparsePoints.of(candidates)]
    for rows, tile in (
        pair
        for block in blocks
        for pair in itertools.product(*map(_split_into_tiles, block))
    ):
        subsets = [points.take(idx) for points, idx in zip(point_sets, (rows, tile))]
        subsets = subsets if dense_sets else _reindex_dimensions(*subsets)[0]
        prefiltered = _prefilter_pairs(*subsets, bounds[rows])
        rows, tile = rows[prefiltered[0]], tile[prefiltered[1]]
        query_vecs, candidate_vecs = (
            points.take(idx).dense() for points, idx in zip(subsets, prefiltered)
        )
        approx_sq_dists = squared_distances(query_vecs, candidate_vecs)
        columns = top_k_columns(-approx_sq_dists, k + 1)
        is_eligible = np.take_along_axis(approx_sq_dists, columns, 1) <= bounds[
            rows, None
        ] + distance_tolerance(candidate_vecs)
        is_eligible &= tile[columns] != self_indices[rows, None]
        sq_dists = np.full(columns.shape, np.inf)
        for rank, mask in enumerate(is_eligible.T):
            # Recompute from coordinate differences to avoid cancellation error in tiny distances.
            sq_dists[mask, rank] = np.square(
                query_vecs[mask] - candidate_vecs[columns[mask, rank]]
            ).sum(axis=1)
        sq_dists, indices = np.hstack([best_sq_dists[rows], sq_dists]), np.hstack(
            [best_indices[rows], tile[columns]]
        )
        order = np.lexsort((indices, sq_dists))[:, :k]
        best_sq_dists[rows], best_indices[rows] = (
            np.take_along_axis(arr, order, 1) for arr in (sq_dists, indices)
        )
        bounds[rows] = np.minimum(bounds[rows], best_sq_dists[rows, -1])
    is_found = best_sq_dists < np.inf
    fields = [
        pa.array(best_sq_dists[is_found]),
        candidates["node"].take(best_indices[is_found]),
    ]
    neighbours = pa.StructArray.from_arrays(fields, ["squared", "neighbour"])
    return pa.record_batch(
        {"node": queries["node"], "found": to_lists(neighbours, is_found.sum(1))}
    )
