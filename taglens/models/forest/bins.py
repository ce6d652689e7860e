"""Per-feature quantile bins, computed from exact counts so they are independent of partitioning.

Scores are first quantized into the *cells* of a fine geometric grid. A forest's bin *edges* for a
tag are the cells containing the quantiles of its training rows with that tag. The full
(forest, tag, cell) count table is too large for one task, so entries are partitioned by tag.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from taglens.functions.draws import Holdout
from taglens.models.blocks import unpack_blocks
from taglens.session import shuffle_partitions

# Cell i covers scores in (GRID[i - 1], GRID[i]]. The grid is 0, then steps of about 1% up to 1.
GRID = np.append(0, np.geomspace(2**-16, 1, 1_023))
N_CELLS = len(GRID) + 1

TAGS_PER_BUNDLE = 16
# Input partitions per partial aggregation. Spreads frequent tags over many tasks to limit skew.
PARTITIONS_PER_COUNT = 32
ENTRIES_PER_STEP = 2**18

# key = (tag index within its bundle) * N_CELLS + cell; ticket is the row's split key.
ENTRY = np.dtype([("key", np.uint16), ("ticket", np.uint32)])


def quantize_scores(scores: np.ndarray) -> np.ndarray:
    """Return the grid cell index of each score."""
    return GRID.searchsorted(scores)


def quantile_edges(cells: np.ndarray, counts: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the last cell of each equal-frequency bin, for each row of `counts`.

    `cells` must be positive and ascending. The first bin is reserved for 0 and the last needs no
    upper edge, so each row has `n_bins - 2` edges.
    """
    totals = counts.sum(axis=1, keepdims=True)
    cumulative = counts.cumsum()
    ranks = -(-totals * np.arange(1, n_bins - 1) // (n_bins - 1))
    indices = cumulative.searchsorted(totals.cumsum(axis=0) - totals + ranks)
    return np.minimum(cells[indices % len(cells)], len(GRID) - 1) * (totals > 0)


def _training_counts(
    entries: np.ndarray, holdouts: Sequence[Holdout], n_keys: int
) -> Iterator[np.ndarray]:
    """Yield the number of training entries per key for each holdout.

    Entries are sorted by key once. Each holdout is then a bitmask, popcounted in 64-bit words.
    """
    keys = entries["key"].copy()
    offsets = np.cumulative_sum(
        np.bincount(keys, minlength=n_keys), include_initial=True
    )
    split_keys = np.pad(
        entries["ticket"].take(keys.argsort(kind="stable")), (0, 64 - len(keys) % 64)
    )
    words = offsets // 64
    bits = (offsets % 64).astype(np.uint64)
    for holdout in holdouts:
        train_mask = ~np.packbits(
            holdout.test_mask(split_keys), bitorder="little"
        ).view("<u8")
        totals = np.bitwise_count(train_mask).cumsum(dtype=np.int64)
        yield np.diff(
            totals.take(words) - np.bitwise_count(train_mask.take(words) >> bits)
        )


def _iter_entry_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    buffer = bytearray()
    for value in (value for batch in batches for value in batch["entries"]):
        buffer += value.as_py()
        if len(buffer) >= ENTRIES_PER_STEP * ENTRY.itemsize:
            yield np.frombuffer(buffer, ENTRY)
            buffer = bytearray()
    yield np.frombuffer(buffer, ENTRY)


def feature_edges(
    blocks: DataFrame, holdouts: Sequence[Holdout], width: int, n_bins: int
) -> np.ndarray:
    """Compute bin edges per holdout and tag, using all rows outside that holdout."""
    edges = np.zeros((len(holdouts), width, n_bins - 1), np.int16)
    if not edges[..., 1:].size:
        return edges
    n_bundles = math.ceil(width / TAGS_PER_BUNDLE)
    n_keys = TAGS_PER_BUNDLE * N_CELLS

    def bucket_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_bucket = (
            TaskContext.get().partitionId() // PARTITIONS_PER_COUNT * n_bundles
        )
        for block in unpack_blocks(batches):
            quantized = quantize_scores(block.scores)
            payloads = []
            for bundle in range(n_bundles):
                rows, lengths = block.rows_of(np.arange(bundle, width, n_bundles))
                keys = (N_CELLS * np.arange(len(lengths))).repeat(lengths) + quantized[
                    rows
                ]
                payloads.append(
                    np.rec.fromarrays(
                        [keys, block.tickets[rows]], dtype=ENTRY
                    ).tobytes()
                )
            bucket_ids = first_bucket + np.arange(n_bundles, dtype=np.int32)
            yield pa.record_batch({"share": bucket_ids, "entries": payloads})

    def count_entries(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(holdouts), n_keys), np.int64)
        for entries in _iter_entry_chunks(batches):
            for totals, chunk_counts in zip(
                counts, _training_counts(entries, holdouts, n_keys)
            ):
                totals += chunk_counts
        used_keys = np.flatnonzero(counts.any(axis=0)).astype(np.uint16)
        downcast = counts.astype(np.min_scalar_type(counts.max())).take(
            used_keys, axis=1
        )
        bundle = np.int32([key[0].as_py() % n_bundles])
        packed = {"keys": [used_keys.tobytes()], "counts": [downcast.tobytes()]}
        yield pa.record_batch(
            {"bundle": bundle, **packed, "type": [downcast.dtype.str]}
        )

    def compute_edges(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((n_keys, len(holdouts)), np.int64)
        is_used = np.zeros(n_keys, bool)
        for row in (row for batch in batches for row in batch.to_pylist()):
            keys = np.frombuffer(row["keys"], np.uint16)
            counts[keys] += (
                np.frombuffer(row["counts"], row["type"]).reshape(len(holdouts), -1).T
            )
            is_used[keys] = True
        for tag_index, tag in enumerate(range(key[0].as_py(), width, n_bundles)):
            cells = 1 + np.flatnonzero(is_used.reshape(-1, N_CELLS)[tag_index, 1:])
            if len(cells):
                tag_edges = quantile_edges(
                    cells, counts[tag_index * N_CELLS + cells].T, n_bins
                )
                yield pa.record_batch(
                    {"tag": [tag], "edges": [tag_edges.astype(np.int16).tobytes()]}
                )

    # These partitions are small but CPU-intensive to count, so Spark must not coalesce them.
    n_tasks = shuffle_partitions(blocks.sparkSession)
    edges_df = (
        blocks.mapInArrow(bucket_entries, "share int, entries binary")
        .repartitionById(n_tasks, "share")
        .groupBy("share")
        .applyInArrow(
            count_entries, "bundle int, keys binary, counts binary, type string"
        )
        .repartitionById(min(n_tasks, n_bundles), "bundle")
        .groupBy("bundle")
        .applyInArrow(compute_edges, "tag long, edges binary")
    )
    for tag, packed in edges_df.collect():
        edges[:, tag, 1:] = np.frombuffer(packed, np.int16).reshape(len(holdouts), -1)
    return edges
