"""Split texts into overlapping tiles and find the periodic spans within each tile.

An *octave* is the range of periods from one power of two up to the next, identified by its lower
bound. Its tiles overlap by the minimum run length of its longest period, so every span of that
length is fully contained in some tile. Within a tile, *boundaries* are spaced so that each run has
a boundary followed by two full periods. The Z-function at that boundary gives the run's period and
end position (Main and Lorentz, 1984).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from taglens.llm.arrays import (
    get_string_buffers,
    group_indices,
    lengths_to_offsets,
    segment_ids,
    ranges,
    to_binary_array,
)
from taglens.llm.words import Words

# `words` holds a 32-bit code per word. Within a text, equal codes mean equal words.
TILE_SCHEMA = "doc_id long, octave long, offset long, words binary"
FRAGMENT_COLUMNS = ("doc_id", "period", "start", "end")

WORDS_PER_BATCH = 2**20
# Compute the Z-function at a boundary only if this many words after it recur at a candidate period.
N_PROBES = 4


@dataclass(frozen=True)
class RunRule:
    """Run thresholds: at least `min_words` words and `min_repeats` repetitions of the period."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 3:
            raise ValueError("a run must hold its period at least three times")

    def shortest(self, period: int) -> int:
        """Return the minimum run length for the given period."""
        return max(self.min_words, self.min_repeats * period)


def split_into_tiles(
    texts: pa.RecordBatch, rule: RunRule, tile_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield tiles for every octave in which a text is long enough to contain a run."""
    words = Words.split(texts["text"])
    word_offsets = lengths_to_offsets(words.lengths)
    octave = 1
    while (max_starts := words.lengths - rule.shortest(octave)).max(initial=-1) >= 0:
        overlap = rule.shortest(2 * octave)
        stride = max(tile_words, 2 * overlap)
        n_tiles = np.maximum(max_starts // stride + 1, 0)
        doc_indices = segment_ids(n_tiles)
        offsets = stride * ranges(np.zeros_like(n_tiles), n_tiles)
        lengths = np.minimum(stride + overlap, words.lengths[doc_indices] - offsets)
        for indices in group_indices(
            lengths_to_offsets(lengths)[:-1] // WORDS_PER_BATCH
        ):
            codes = words.codes[
                ranges(
                    word_offsets[doc_indices[indices]] + offsets[indices],
                    lengths[indices],
                )
            ]
            yield pa.record_batch(
                {
                    "doc_id": texts["doc_id"].take(doc_indices[indices]),
                    "octave": np.full(len(indices), octave),
                    "offset": offsets[indices],
                    "words": to_binary_array(
                        codes, lengths_to_offsets(lengths[indices])
                    ),
                }
            )
        octave *= 2


def z_function(words: Sequence[int], boundary: int, n_shifts: int) -> list[int]:
    """Return the common prefix length of `words[boundary:]` with each shift; 0 for shift 0."""
    z_values = [0] * n_shifts
    left = 0
    right = 0
    n_words = len(words) - boundary
    for shift in range(1, min(n_shifts, n_words)):
        n = min(z_values[shift - left], right - shift) if shift < right else 0
        while (
            shift + n < n_words and words[boundary + n] == words[boundary + shift + n]
        ):
            n += 1
        z_values[shift] = n
        if shift + n > right:
            left, right = shift, shift + n
    return z_values


def _find_periodic_spans(
    words: Sequence[int], boundaries: list[int], octave: int
) -> list[tuple[int, ...]]:
    """Return (period, start, end) for each maximal span with two periods after some boundary."""
    starts, max_end = {}, 0
    for boundary in boundaries:
        # Skip boundaries well inside a known span: they would only find the same span again.
        if boundary + 4 * octave <= max_end:
            continue
        longest_match = 0
        for period, match_length in enumerate(z_function(words, boundary, 2 * octave)):
            # If a smaller shift matches for a full period, this period is a multiple of another.
            if longest_match < period <= match_length:
                end = boundary + period + match_length
                max_end = max(max_end, end)
                if period >= octave and (period, end) not in starts:
                    start = boundary
                    while start and words[start - 1] == words[start - 1 + period]:
                        start -= 1
                    starts[period, end] = start
            longest_match = max(longest_match, match_length)
    return [(period, start, end) for (period, end), start in starts.items()]


def _find_candidate_boundaries(
    codes: np.ndarray, boundaries: np.ndarray, octave: int
) -> np.ndarray:
    """Return the indices of boundaries after which a period in the octave may occur twice."""
    padded = np.append(codes, np.full(octave, -1, codes.dtype))
    lookahead = sliding_window_view(padded, octave)[boundaries + octave]
    indices, period_offsets = np.nonzero(lookahead == codes[boundaries, None])
    for probe in np.unique(np.linspace(0, octave - 1, N_PROBES, dtype=int))[1:]:
        positions = boundaries[indices] + probe
        is_match = padded[positions] == padded[positions + octave + period_offsets]
        indices = indices[is_match]
        period_offsets = period_offsets[is_match]
    return np.unique(indices)


def _iter_fragments(tiles: pa.RecordBatch, rule: RunRule) -> Iterator[tuple[int, ...]]:
    """Yield a `FRAGMENT_COLUMNS` tuple per run in each tile. All tiles must share one octave."""
    octave = tiles["octave"][0].as_py()
    doc_ids = tiles["doc_id"].to_pylist()
    offsets = tiles["offset"].to_pylist()
    data, byte_offsets = get_string_buffers(tiles["words"])
    codes = data[: byte_offsets[-1]].view(np.int32)
    code_offsets = byte_offsets // codes.itemsize
    spacing = (rule.min_repeats - 2) * octave + 1
    counts = (np.diff(code_offsets) - 2 * octave) // spacing + 1
    tile_indices = segment_ids(counts)
    boundaries = spacing * ranges(np.zeros_like(counts), counts)
    candidates = _find_candidate_boundaries(
        codes, code_offsets[tile_indices] + boundaries, octave
    )
    for group in group_indices(tile_indices[candidates]):
        tile = tile_indices[candidates[group[0]]]
        words = codes[code_offsets[tile] : code_offsets[tile + 1]].tolist()
        for period, start, end in _find_periodic_spans(
            words, boundaries[candidates[group]].tolist(), octave
        ):
            if end - start >= rule.shortest(period):
                yield doc_ids[tile], period, offsets[tile] + start, offsets[tile] + end


def find_runs_in_tiles(tiles: pa.RecordBatch, rule: RunRule) -> pa.RecordBatch:
    """Find runs in each tile independently. A run that reaches a tile's edge may extend past it."""
    by_octave = map(tiles.take, group_indices(tiles["octave"].to_numpy()))
    fragments = [
        fragment
        for octave_tiles in by_octave
        for fragment in _iter_fragments(octave_tiles, rule)
    ]
    columns = np.array(fragments, np.int64).reshape(-1, len(FRAGMENT_COLUMNS)).T
    return pa.record_batch(dict(zip(FRAGMENT_COLUMNS, columns)))
