"""Executor-side forward and inverted indexes over the tags in a batch of rows."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from taglens.functions.batches import explode_lists, list_lengths


@dataclass(frozen=True)
class TagIndex:
    """Stores `tags` grouped by row (CSR) and `rows` grouped by tag (CSC), with their offsets."""

    tags: np.ndarray
    row_starts: np.ndarray
    rows: np.ndarray
    tag_starts: np.ndarray

    def __len__(self) -> int:
        return len(self.row_starts) - 1

    @property
    def width(self) -> int:
        """The number of tag ids."""
        return len(self.tag_starts) - 1

    def rows_with(self, tag: int) -> np.ndarray:
        """Return the indices of the rows that contain `tag`."""
        return self.rows[self.tag_starts[tag] : self.tag_starts[tag + 1]]

    def rows_of(self, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated row indices and per-tag row counts for a small set of tags."""
        starts = self.tag_starts.take(tags)
        ends = self.tag_starts.take(tags + 1)
        postings = [
            self.rows[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return np.concatenate(postings), ends - starts

    def tags_of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated tags and per-row tag counts for any number of rows."""
        ends = self.row_starts.take(rows + 1)
        lengths = ends - self.row_starts.take(rows)
        offsets = (ends - lengths.cumsum()).repeat(lengths)
        return self.tags.take(np.arange(len(offsets)) + offsets), lengths


def index_tags(
    tag_ids: pa.ListArray, min_width: int = 0, order: np.ndarray | None = None
) -> TagIndex:
    """Build an index from one list of distinct tag ids per row.

    Each tag's row indices follow `order` if given, and are ascending otherwise.
    """
    rows, tags = explode_lists(tag_ids if order is None else tag_ids.take(order))
    tag_counts = np.bincount(tags, minlength=min_width)
    # Downcast so that NumPy can use radix sort, which it applies to narrow integer types.
    tag_dtype = np.min_scalar_type(len(tag_counts))
    rows = rows[tags.to_numpy().astype(tag_dtype).argsort(kind="stable")]
    return TagIndex(
        tags=tag_ids.flatten().to_numpy().astype(tag_dtype),
        row_starts=np.cumulative_sum(list_lengths(tag_ids), include_initial=True),
        rows=rows if order is None else order[rows],
        tag_starts=np.cumulative_sum(tag_counts, include_initial=True),
    )
