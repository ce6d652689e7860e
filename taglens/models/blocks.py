"""Indexed blocks of observations for iterative training algorithms."""

from bisect import bisect_right
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from taglens.functions.batches import rebatch
from taglens.functions.tag_index import TagIndex, index_tags
from taglens.session import default_settings
from taglens.sources.scratch import cached

# Columns required for training. A row's feature vector is `score` at `tag_ids` and 0 elsewhere.
COLUMNS = ("ticket", "class_id", "score", "tag_ids")

ROWS_PER_BLOCK = 200_000

# Limit Python worker memory: Spark would otherwise send 64 MB batches, and a worker holds several.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}

ARRAY_TYPES = {
    "tags": np.int32,
    "row_starts": np.int32,
    "rows": np.int64,
    "tag_starts": np.int32,
    "tickets": np.uint32,
    "class_ids": np.int64,
    "scores": np.float64,
}


@dataclass(frozen=True)
class Block(TagIndex):
    """A tag index together with the remaining training columns of each row.

    Each tag's rows are sorted by ascending score, so any score range is contiguous.
    """

    tickets: np.ndarray
    class_ids: np.ndarray
    scores: np.ndarray

    @classmethod
    def index(cls, batch: pa.RecordBatch, width: int) -> Self:
        """Build an indexed block from a batch that contains `COLUMNS`."""
        scores = batch["score"].to_numpy()
        arrays = {
            **vars(index_tags(batch["tag_ids"], width, scores.argsort())),
            "tickets": batch["ticket"].to_numpy(),
            "class_ids": batch["class_id"].fill_null(-1).to_numpy(),
            "scores": scores,
        }
        return cls(
            **{name: arrays[name].astype(dtype) for name, dtype in ARRAY_TYPES.items()}
        )

    def rows_above(self, tag: int, score: float) -> np.ndarray:
        """Return the indices of rows that have `tag` and a score greater than `score`."""
        rows = self.rows_with(tag)
        return rows[bisect_right(rows, score, key=self.scores.item) :]

    @cached_property
    def _by_class(self) -> tuple[np.ndarray, np.ndarray]:
        rows = self.class_ids.argsort()
        return rows, self.class_ids.take(rows)

    def rows_of_class(self, class_id: int) -> np.ndarray:
        """Return the row indices of a class. The sort is cached, so further lookups are cheap."""
        rows, class_ids = self._by_class
        return rows[
            class_ids.searchsorted(class_id) : class_ids.searchsorted(class_id, "right")
        ]


@contextmanager
def cached_blocks(rows: DataFrame, width: int) -> Iterator[DataFrame]:
    """Index `rows` once and yield a cached DataFrame with one row per `Block`.

    Pass a materialized table so that blocks are cheap to recompute after an executor is lost.
    Within the context, tasks receive one block at a time, regardless of partition size.
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, ROWS_PER_BLOCK):
            block = Block.index(batch, width)
            yield pa.record_batch(
                {name: [getattr(block, name).tobytes()] for name in ARRAY_TYPES}
            )

    schema = ", ".join(f"{name} binary" for name in ARRAY_TYPES)
    with (
        default_settings(rows.sparkSession, SMALL_BATCHES),
        cached(rows.select(*COLUMNS).mapInArrow(pack_blocks, schema)) as blocks,
    ):
        yield blocks


def _get_buffer(column: pa.Array, row: int) -> pa.Buffer:
    """Return a zero-copy view of a binary value. Indexing the column would copy it."""
    _, offsets, data = column.buffers()
    dtype = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    start, end = np.frombuffer(offsets, dtype, column.offset + row + 2)[-2:].tolist()
    return data[start:end]


def unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Yield the blocks in a partition of `cached_blocks` as zero-copy views of the batches."""
    for batch in batches:
        for row in range(batch.num_rows):
            buffers = (_get_buffer(column, row) for column in batch.columns)
            yield Block(*map(np.frombuffer, buffers, ARRAY_TYPES.values()))
