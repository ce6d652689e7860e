"""Helpers for ragged NumPy arrays and for packing records as binary to reduce shuffle cost."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Limit the text a task processes at a time to bound the size of its intermediate arrays.
TEXT_BYTES_PER_BATCH = 4 * 2**20

# The executor and its Python worker each hold two copies of a batch; Spark's default is 64 MB.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(TEXT_BYTES_PER_BATCH)
}

PACKED_SCHEMA = "bucket int, records binary"


def text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = TEXT_BYTES_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose `text` column exceeds `max_bytes` by at most one value."""
    for batch in batches:
        starts = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        boundaries = [
            *np.flatnonzero(is_run_start(starts // max_bytes)),
            batch.num_rows,
        ]
        yield from (batch[start:end] for start, end in zip(boundaries, boundaries[1:]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.cumulative_sum(lengths, include_initial=True, dtype=np.int64)


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.arange(len(lengths)).repeat(lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return (starts - offsets[:-1]).repeat(lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(len(lengths), np.result_type(values, np.int64))
    is_nonempty = lengths > 0
    sums[is_nonempty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def group_indices(keys: np.ndarray) -> list[np.ndarray]:
    """Group indices by key, with both keys and indices in ascending order."""
    order = np.argsort(keys, kind="stable")
    boundaries = [*np.flatnonzero(is_run_start(keys[order])).tolist(), len(keys)]
    return [order[start:end] for start, end in zip(boundaries, boundaries[1:])]


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of an Arrow string array as NumPy arrays."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    return (
        np.frombuffer(data or b"", np.uint8),
        np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset),
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array in which each value holds one segment's raw bytes."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offset_buffer, pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def pack(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Serialize fixed-width records into one `PACKED_SCHEMA` row per non-empty bucket."""
    order = np.argsort(buckets, kind="stable")
    bucket_ids, counts = np.unique(buckets, return_counts=True)
    blobs = to_binary_array(records.take(order), lengths_to_offsets(counts))
    return pa.record_batch({"bucket": bucket_ids.astype(np.int32), "records": blobs})


def unpack(blobs: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Deserialize packed binary values into a single array of records, skipping nulls."""
    return np.frombuffer(b"".join(blobs.drop_null().to_pylist()), dtype)


def compress(values: np.ndarray) -> bytes:
    """Compress an array with zstd after grouping its elements' bytes by position (byte shuffle)."""
    byte_planes = (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(-1, values.itemsize)
        .T.copy()
    )
    return byte_planes.size.to_bytes(8) + pa.compress(
        byte_planes.ravel(), "zstd", asbytes=True
    )


def decompress(blob: bytes, dtype: np.dtype) -> np.ndarray:
    """Restore an array from the output of `compress`."""
    byte_planes = np.frombuffer(
        pa.decompress(blob[8:], int.from_bytes(blob[:8]), "zstd"), np.uint8
    )
    return (
        byte_planes.reshape(np.dtype(dtype).itemsize, -1).T.copy().ravel().view(dtype)
    )
