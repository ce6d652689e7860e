"""Select a subset of suffixes to sort while guaranteeing that no repeat is missed.

A *window* is any substring of `length` bytes in a text. Its *anchor* is the position in its first
half whose 8-byte n-gram has the minimum hash (winnowing; Schleimer et al., 2003). This depends only
on the window's bytes, so equal windows have anchors at equal offsets, and the suffixes at those
anchors share a half-window prefix, the *stem*. Adjacent windows usually share an anchor and are
grouped into a *piece*, so one suffix represents about `length / 4` windows.
"""

from collections.abc import Iterable, Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from taglens.llm.arrays import is_run_start, lengths_to_offsets, ranges

# (document id, byte offset in its text, bytes starting at that offset)
Excerpt = tuple[int, int, bytes]

# The byte range [start, stop) covers all windows that share this anchor.
PIECE = np.dtype([("start", "i4"), ("anchor", "i4"), ("stop", "i4")])

BYTES_PER_BLOCK = 2 * 2**20
WINDOWS_IN_CACHE = 2**15
GRAM_BYTES = 8
PLACE_BITS = np.uint64(2**20 - 1)
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def stem_length(length: int) -> int:
    """Return the number of bytes in a window guaranteed to lie at or after its anchor."""
    return length // 2


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


class TextBlock:
    """Excerpts concatenated in corpus order. A *position* is an index into this byte buffer."""

    def __init__(self, excerpts: Iterable[Excerpt], length: int):
        doc_ids, offsets, texts = zip(*sorted(excerpts))
        self.length = length
        self.stem = stem_length(length)
        self.data = np.frombuffer(
            b"".join([bytes(length), *texts, bytes(length)]), np.uint8
        )
        self._edges = (
            lengths_to_offsets(np.array([len(text) for text in texts])) + length
        )
        self._doc_ids = np.array(doc_ids)
        self._shifts = np.array(offsets) - self._edges[:-1]
        self._grams = np.ndarray(
            len(self.data) - GRAM_BYTES + 1, "<u8", self.data, strides=1
        )

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its document id and byte offset within that document."""
        excerpt_indices = self._edges.searchsorted(positions, "right") - 1
        return self._doc_ids[excerpt_indices], positions + self._shifts[excerpt_indices]

    def rows(self, positions: np.ndarray, width: int) -> np.ndarray:
        """Return a new matrix whose rows are the `width` bytes starting at each position."""
        return sliding_window_view(self.data, width)[positions]

    def fingerprints(self, positions: np.ndarray, width: int) -> np.ndarray:
        """Hash the `width` bytes starting at each position."""
        hashes = np.zeros(len(positions), np.uint64)
        for offset in (*range(0, width - GRAM_BYTES, GRAM_BYTES), width - GRAM_BYTES):
            hashes = (hashes ^ self._grams[positions + offset]) * GOLDEN_RATIO
            hashes ^= hashes >> np.uint64(32)
        return hashes.view(np.int64)

    def _anchors(self) -> np.ndarray:
        """Return the anchor of the window at each position, taking the leftmost on hash ties."""
        search_width = self.length - self.stem + 1
        positions = np.arange(WINDOWS_IN_CACHE + search_width - 1, dtype=np.uint64)
        anchors = []
        for chunk_start in range(
            0, len(self._grams) - search_width + 1, WINDOWS_IN_CACHE
        ):
            hashes = (
                self._grams[chunk_start : chunk_start + len(positions)] * GOLDEN_RATIO
            )
            minima = _sliding_minimum(
                hashes & ~PLACE_BITS | positions[: len(hashes)], search_width
            )
            anchors.append((minima & PLACE_BITS).astype(np.int32) + chunk_start)
        return np.concatenate(anchors)

    def pieces(self) -> np.ndarray:
        """Return pieces in corpus order, covering each window of each excerpt exactly once."""
        anchors = self._anchors()
        range_starts = self._edges[:-1]
        range_stops = self._edges[1:] - self.length + 1
        window_bounds = np.column_stack([range_starts, range_stops]).ravel()
        is_boundary = is_run_start(anchors)
        is_boundary[window_bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        is_in_excerpt = window_bounds.searchsorted(boundaries[:-1], "right") % 2 == 1
        start = boundaries[:-1][is_in_excerpt]
        stop = boundaries[1:][is_in_excerpt] + self.length - 1
        return np.rec.fromarrays([start, anchors[start], stop], dtype=PIECE)

    def single_windows(self, pieces: np.ndarray) -> np.ndarray:
        """Split pieces into one piece per window, each anchored at its first byte."""
        counts = pieces["stop"] - pieces["start"] - self.length + 1
        start = np.sort(ranges(pieces["start"], counts))
        return np.rec.fromarrays([start, start, start + self.length], dtype=PIECE)


def text_blocks(excerpts: Iterable[Excerpt], length: int) -> Iterator[TextBlock]:
    """Batch excerpts into blocks of bounded size.

    Long excerpts are split into overlapping chunks so that no window is lost.
    """
    buffer, n_bytes = [], 0
    for doc_id, offset, text in excerpts:
        for chunk_start in range(0, len(text) - length + 1, BYTES_PER_BLOCK):
            chunk = text[chunk_start : chunk_start + BYTES_PER_BLOCK + length - 1]
            buffer.append((doc_id, offset + chunk_start, chunk))
            n_bytes += len(chunk)
            if n_bytes >= BYTES_PER_BLOCK:
                yield TextBlock(buffer, length)
                buffer, n_bytes = [], 0
    if buffer:
        yield TextBlock(buffer, length)
