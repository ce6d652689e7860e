"""Build and merge sorted, front-coded runs of suffixes to find duplicate spans."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa

from taglens.llm.arrays import (
    is_run_start,
    lengths_to_offsets,
    pack,
    to_binary_array,
    unpack,
)
from taglens.llm.suffixes.anchors import TextBlock, stem_length
from taglens.llm.suffixes.loser_tree import merge_runs
from taglens.operators.buckets import assign_buckets

# A row holds either one run or, in `settled`, duplicate spans already resolved on the map side.
RUN_SCHEMA = (
    "bucket int, suffixes binary, tails binary, contexts binary, settled binary"
)

# A suffix has `n_after` bytes: `n_shared` in common with the previous suffix, followed by its tail.
# Its context is the `n_before` preceding bytes of its piece, in reverse order.
SUFFIX = np.dtype(
    [
        ("doc_id", "i8"),
        ("offset", "i4"),
        ("n_before", "i2"),
        ("n_after", "i2"),
        ("n_shared", "i2"),
    ]
)
SPAN = np.dtype([("doc_id", "i8"), ("start", "i4"), ("stop", "i4")])

SUFFIXES_PER_SORT = 100_000


def merge_spans(doc_id: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each document and return them in corpus order."""
    order = np.lexsort((start, doc_id))
    doc_id = doc_id[order]
    start = start[order]
    stop = stop[order]
    doc_offset = np.cumsum(is_run_start(doc_id)) << 32
    max_stop = np.maximum.accumulate(stop + doc_offset)
    group_starts = np.flatnonzero(start + doc_offset > np.append(0, max_stop)[:-1])
    merged = [
        doc_id[group_starts],
        start[group_starts],
        np.maximum.reduceat(stop, group_starts),
    ]
    return np.rec.fromarrays(merged, dtype=SPAN)


def _prefix_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return a mask that selects the first `lengths[i]` elements of row `i`."""
    return np.arange(width, dtype=np.int16) < lengths.astype(np.int16)[:, None]


def _as_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each row and the previous row."""
    differs = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=differs[1:, :-1])
    return differs.argmax(axis=1)


def _build_run_batch(
    bucket: np.ndarray | pa.Array, **columns: pa.Array
) -> pa.RecordBatch:
    nulls = pa.nulls(len(bucket), pa.binary())
    names = ("suffixes", "tails", "contexts", "settled")
    return pa.record_batch(
        {"bucket": bucket, **{name: columns.get(name, nulls) for name in names}}
    )


@dataclass(frozen=True)
class _Suffixes:
    """Pieces with their bytes after and before the anchor, stored as zero-padded rows."""

    pieces: np.ndarray
    after: np.ndarray
    before: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> Self:
        return type(self)(self.pieces[rows], self.after[rows], self.before[rows])


def _sort_and_deduplicate(
    block: TextBlock, pieces: np.ndarray
) -> tuple[_Suffixes, np.ndarray]:
    """Return the first occurrence of each distinct piece in suffix order, and the duplicates."""
    n_after = pieces["stop"] - pieces["anchor"]
    n_before = pieces["anchor"] - pieces["start"]
    width = block.length - block.stem
    after = block.rows(pieces["anchor"], block.length) * _prefix_mask(
        n_after, block.length
    )
    before = block.rows(pieces["anchor"] - width, width)[:, ::-1] * _prefix_mask(
        n_before, width
    )
    lengths = np.column_stack([n_after, n_before]).astype(">u2").view(np.uint8)
    keys = _as_strings(np.hstack([after, lengths, before]))
    order = np.argsort(keys, kind="stable")
    is_first = is_run_start(keys[order])
    return _Suffixes(pieces, after, before)[order[is_first]], pieces[order[~is_first]]


def _front_code(
    block: TextBlock, suffixes: _Suffixes, buckets: np.ndarray
) -> pa.RecordBatch:
    """Split sorted suffixes into one run per bucket, omitting shared prefixes (front coding)."""
    run = suffixes[np.argsort(buckets, kind="stable")]
    bucket_ids, counts = np.unique(buckets, return_counts=True)
    run_offsets = lengths_to_offsets(counts)
    anchors = run.pieces["anchor"]
    n_after = run.pieces["stop"] - anchors
    n_before = anchors - run.pieces["start"]
    n_shared = np.minimum.reduce(
        [_common_prefix_lengths(run.after), n_after, np.roll(n_after, 1)]
    )
    n_shared[run_offsets[:-1]] = 0
    records = np.rec.fromarrays(
        [*block.locate(anchors), n_before, n_after, n_shared], dtype=SUFFIX
    )
    tails = run.after[
        _prefix_mask(n_after, block.length) & ~_prefix_mask(n_shared, block.length)
    ]
    contexts = run.before[_prefix_mask(n_before, run.before.shape[1])]
    return _build_run_batch(
        bucket_ids,
        suffixes=to_binary_array(records, run_offsets),
        tails=to_binary_array(
            tails, lengths_to_offsets(n_after - n_shared)[run_offsets]
        ),
        contexts=to_binary_array(contexts, lengths_to_offsets(n_before)[run_offsets]),
    )


def _pack_duplicate_spans(
    block: TextBlock, duplicates: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    doc_id, start = block.locate(duplicates["start"])
    spans = merge_spans(doc_id, start, start + duplicates["stop"] - duplicates["start"])
    packed = pack(spans, assign_buckets(spans["doc_id"], n_buckets))
    return _build_run_batch(packed["bucket"], settled=packed["records"])


def build_sorted_runs(
    block: TextBlock, hot_stems: np.ndarray, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a block's suffixes as front-coded runs, hash-partitioned into buckets by stem.

    Duplicate pieces within the block are resolved here, so heavily duplicated text shuffles only
    one suffix per block. Stems in `hot_stems` occur in too many distinct pieces for one bucket. To
    avoid skew, each of their windows is emitted as a separate suffix and bucketed by all its bytes.
    """
    all_pieces = block.pieces()
    for start in range(0, len(all_pieces), SUFFIXES_PER_SORT):
        suffixes, duplicates = _sort_and_deduplicate(
            block, all_pieces[start : start + SUFFIXES_PER_SORT]
        )
        stems = block.fingerprints(suffixes.pieces["anchor"], block.stem)
        is_regular = ~np.isin(stems, hot_stems)
        yield _pack_duplicate_spans(block, duplicates, n_buckets)
        yield _front_code(
            block, suffixes[is_regular], assign_buckets(stems[is_regular], n_buckets)
        )

        hot_pieces = suffixes.pieces[~is_regular]
        step = max(1, SUFFIXES_PER_SORT // block.stem)
        for i in range(0, len(hot_pieces), step):
            windows, duplicates = _sort_and_deduplicate(
                block, block.single_windows(hot_pieces[i : i + step])
            )
            window_hashes = block.fingerprints(windows.pieces["anchor"], block.length)
            yield _pack_duplicate_spans(block, duplicates, n_buckets)
            yield _front_code(block, windows, assign_buckets(window_hashes, n_buckets))


def _decode_front_coded(suffixes: bytes, tails: bytes) -> Iterator[tuple[bytes, int]]:
    suffix, offset = b"", 0
    for n_after, n_shared in np.frombuffer(suffixes, SUFFIX)[
        ["n_after", "n_shared"]
    ].tolist():
        end = offset + n_after - n_shared
        suffix = suffix[:n_shared] + tails[offset:end]
        offset = end
        yield suffix, n_shared


def _build_suffix_array(runs: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge runs and return the sorted suffixes and their contexts. `n_shared` is the LCP array."""
    decoded = list(
        map(
            _decode_front_coded, runs["suffixes"].to_pylist(), runs["tails"].to_pylist()
        )
    )
    suffixes = unpack(runs["suffixes"], SUFFIX)
    merged = np.fromiter(
        merge_runs(decoded), [("run", "i4"), ("n_shared", "i2")], len(suffixes)
    )
    order = np.argsort(np.argsort(merged["run"], kind="stable"))
    contexts = np.zeros((len(suffixes), length - stem_length(length)), np.uint8)
    contexts[_prefix_mask(suffixes["n_before"], contexts.shape[1])] = unpack(
        runs["contexts"], np.uint8
    )
    suffixes = suffixes[order]
    suffixes["n_shared"] = merged["n_shared"]
    return suffixes, contexts[order]


def _find_duplicate_windows(
    suffixes: np.ndarray, contexts: np.ndarray, length: int
) -> np.ndarray:
    """Return the spans of windows that duplicate an earlier window, given a suffix array.

    Two windows that start `shift` bytes before their anchors are equal if their contexts share
    `shift` bytes and their suffixes share the rest. All windows of a piece overlap, so each piece
    yields at most one span.
    """
    by_context = np.argsort(_as_strings(contexts))
    context_lcp = _common_prefix_lengths(contexts[by_context])
    suffix_lcp = suffixes["n_shared"].copy()
    by_position = np.lexsort((suffixes["offset"], suffixes["doc_id"]))
    context_rank = np.argsort(by_context)[by_position]
    doc_id, offset, n_before, n_after = (
        suffixes[name][by_position] for name in SUFFIX.names[:4]
    )
    start = np.zeros_like(offset)
    stop = np.zeros_like(offset)
    for shift in range(contexts.shape[1] + 1):
        candidates = np.flatnonzero((n_before >= shift) & (n_after >= length - shift))
        suffix_class = np.cumsum(suffix_lcp < length - shift)[by_position[candidates]]
        context_class = np.cumsum(context_lcp < shift)[context_rank[candidates]]
        duplicates = candidates[
            pd.Series(suffix_class << 32 | context_class).duplicated()
        ]
        start[duplicates] = offset[duplicates] - shift
        stop[duplicates] = np.maximum(stop[duplicates], start[duplicates] + length)
    return np.rec.fromarrays([doc_id, start, stop], dtype=SPAN)[stop > 0]


def find_repeats_in_bucket(rows: pa.Table, length: int) -> np.ndarray:
    """Return the merged spans of all duplicate windows in one bucket's `RUN_SCHEMA` rows."""
    spans = unpack(rows["settled"], SPAN)
    runs = rows.filter(rows["suffixes"].is_valid())
    if runs.num_rows:
        spans = np.concatenate(
            [spans, _find_duplicate_windows(*_build_suffix_array(runs, length), length)]
        )
    return merge_spans(spans["doc_id"], spans["start"], spans["stop"])
