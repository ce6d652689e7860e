"""Spark job that finds and removes all repeated passages.

1. Fingerprint the anchors' stems to find candidate windows.
2. Sort the suffixes at those anchors block by block, then front-code and shuffle them.
3. Merge each bucket's runs with loser trees into a suffix array and its LCP array, which identify
   repeated windows by exact byte comparison.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, desc, struct

from taglens.functions.batches import explode_lists, to_lists
from taglens.llm.arrays import PACKED_SCHEMA, is_run_start, pack, text_batches, unpack
from taglens.llm.corpus import document_texts, total_bytes, unpack_carried
from taglens.llm.suffixes.anchors import Excerpt, TextBlock, text_blocks
from taglens.llm.suffixes.runs import (
    RUN_SCHEMA,
    SPAN,
    merge_spans,
    find_repeats_in_bucket,
    build_sorted_runs,
)
from taglens.operators.buckets import bucket_count, assign_buckets, apply_per_bucket
from taglens.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    shuffle_cleanup_scope,
)

# A piece whose windows start in [start, stop). A stem's first piece in a block stores the number of
# other variants in that block; `is_shared` is set if the block has multiple pieces with the stem.
STEM_OCCURRENCE = np.dtype(
    [*SPAN.descr, ("stem", "i8"), ("n_variants", "i4"), ("is_shared", "?")]
)

STEMS_PER_BUCKET = 800_000
SUFFIXES_PER_BUCKET = 150_000

# Caps the broadcast list of hot stems. A stem beyond the cap has under 1/100,000 of all variants
# and is merged normally: which stems are treated as hot does not affect the result.
MAX_HOT_STEMS = 100_000


def _bucket_stem_occurrences(block: TextBlock, n_buckets: int) -> pa.RecordBatch:
    """Bucket a block's pieces: each stem's first by stem, the rest by position to avoid skew."""
    pieces = block.pieces()
    stems = block.fingerprints(pieces["anchor"], block.stem)
    _, first_indices, group_ids, counts = np.unique(
        stems, return_index=True, return_inverse=True, return_counts=True
    )
    is_shared = counts[group_ids] > 1
    shared_pieces = pieces[is_shared]
    first_window_hash = block.fingerprints(shared_pieces["start"], block.length)
    last_window_hash = block.fingerprints(
        shared_pieces["stop"] - block.length, block.length
    )
    _, variant_indices = np.unique(
        3 * first_window_hash + last_window_hash, return_index=True
    )
    n_variants = np.bincount(
        first_indices[group_ids[is_shared][variant_indices]], minlength=len(pieces)
    )

    doc_id, start = block.locate(pieces["start"])
    stop = start + pieces["stop"] - pieces["start"] - block.length + 1
    columns = [doc_id, start, stop, stems, np.maximum(n_variants - 1, 0), is_shared]
    bucket_keys = doc_id + start
    bucket_keys[first_indices] = stems[first_indices]
    return pack(
        np.rec.fromarrays(columns, dtype=STEM_OCCURRENCE),
        assign_buckets(bucket_keys, n_buckets),
    )


def _find_shared_stems(bucket: pa.Table) -> pa.Table:
    occurrences = unpack(bucket["records"], STEM_OCCURRENCE)
    order = np.argsort(occurrences["stem"])
    is_first = is_run_start(occurrences["stem"][order])
    n_variants = np.zeros(len(occurrences), np.int64)
    n_variants[is_first] = np.add.reduceat(
        occurrences["n_variants"][order], np.flatnonzero(is_first)
    )
    is_candidate = occurrences["is_shared"][order] | ~(is_first & np.roll(is_first, -1))
    candidates = {
        name: occurrences[name][order[is_candidate]] for name in (*SPAN.names, "stem")
    }
    return pa.table({**candidates, "n_variants": n_variants[is_candidate]})


def _find_candidates(texts: DataFrame, length: int) -> DataFrame:
    """Return pieces whose stem occurs more than once. One row per stem holds its variant count."""
    n_buckets = bucket_count(
        texts.sparkSession, 4 * total_bytes(texts) / length, STEMS_PER_BUCKET
    )

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        excerpts = (
            (doc_id, 0, text)
            for batch in text_batches(batches)
            for doc_id, text in zip(batch["doc_id"].to_pylist(), _texts_as_bytes(batch))
        )
        return (
            _bucket_stem_occurrences(block, n_buckets)
            for block in text_blocks(excerpts, length)
        )

    schema = "doc_id long, start int, stop int, stem long, n_variants long"
    return apply_per_bucket(
        texts.mapInArrow(fingerprint_partition, PACKED_SCHEMA),
        _find_shared_stems,
        schema,
    )


def _texts_as_bytes(batch: pa.RecordBatch) -> list[bytes]:
    return batch["text"].cast(pa.binary()).to_pylist()


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's spans into one row, at most a few times the size of its text."""
    span_list = collect_list(struct("start", "stop")).alias("spans")
    return (
        spans.select(*SPAN.names).repartition("doc_id").groupBy("doc_id").agg(span_list)
    )


def _merge_row_spans(batch: pa.RecordBatch) -> np.ndarray:
    """Merge each row's spans into maximal spans, using the row index as the document id."""
    row_indices, spans = explode_lists(batch["spans"])
    return merge_spans(
        row_indices, spans.field("start").to_numpy(), spans.field("stop").to_numpy()
    )


def _iter_candidate_excerpts(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[Excerpt]:
    for batch in text_batches(batches):
        doc_ids = batch["doc_id"].to_pylist()
        texts = _texts_as_bytes(batch)
        for row, start, stop in _merge_row_spans(batch).tolist():
            yield doc_ids[row], start, texts[row][start : stop + length - 1]


def _find_repeated_spans(texts: DataFrame, length: int, max_variants: int) -> DataFrame:
    """Return (doc_id, spans) for documents that contain repeats. The spans may overlap."""
    spark = texts.sparkSession
    candidates, n_candidates = materialize_with_metrics(
        _find_candidates(texts, length), "count(*)"
    )
    ranked_stems = candidates.filter(col("n_variants") > max_variants).orderBy(
        desc("n_variants")
    )
    hot_stems = ranked_stems.select("stem", "n_variants").limit(MAX_HOT_STEMS).collect()
    hot_stems_broadcast = spark.sparkContext.broadcast(
        np.array([row.stem for row in hot_stems], np.int64)
    )
    n_suffixes = n_candidates + sum(row.n_variants for row in hot_stems) * length // 2
    n_buckets = bucket_count(spark, n_suffixes, SUFFIXES_PER_BUCKET)

    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(_iter_candidate_excerpts(batches, length), length):
            yield from build_sorted_runs(block, hot_stems_broadcast.value, n_buckets)

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        spans = find_repeats_in_bucket(bucket, length)
        return pa.table({name: spans[name].copy() for name in SPAN.names})

    runs = texts.join(_group_spans_by_document(candidates), "doc_id").mapInArrow(
        sort_suffixes, RUN_SCHEMA
    )
    spans = materialize(
        _group_spans_by_document(
            apply_per_bucket(runs, merge_bucket, "doc_id long, start int, stop int")
        )
    )
    release(candidates)
    return spans


def _remove_spans(batch: pa.RecordBatch, as_text: bool) -> pa.RecordBatch:
    texts = _texts_as_bytes(batch)
    spans = _merge_row_spans(batch)
    bounds_by_row = [[0] for _ in texts]
    for row, start, stop in spans.tolist():
        bounds_by_row[row] += start, stop
    parts_by_row = (
        [text[start:stop] for start, stop in zip(bounds[::2], [*bounds[1::2], None])]
        for text, bounds in zip(texts, bounds_by_row)
    )
    if as_text:
        deduplicated = pa.array(
            [
                "".join(part.decode(errors="ignore") for part in parts)
                for parts in parts_by_row
            ]
        )
    else:
        deduplicated = pa.array(
            [b"".join(parts) for parts in parts_by_row], pa.binary()
        )
    removed_spans = pa.table(
        {name: spans[name].copy() for name in ("start", "stop")}
    ).to_struct_array()
    n_spans = np.bincount(spans["doc_id"], minlength=len(texts))
    return (
        batch.drop_columns(["text", "spans"])
        .append_column("n_bytes", pa.array(map(len, texts), pa.int64()))
        .append_column("removed", to_lists(removed_spans.combine_chunks(), n_spans))
        .append_column("kept", deduplicated)
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    as_text: bool = False,
    carry: Sequence[str] = (),
    max_variants: int = 2_000,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document, so the
    first occurrence is kept. Occurrences may overlap, never cross document boundaries, and are
    matched against the original input.

    Returns one row per document: `doc_id`, `n_bytes`, the maximal `removed` spans as (start, stop)
    byte offsets, the `kept` bytes and the `carry` columns. With `as_text`, `kept` is a string, and
    any character split by a span boundary is dropped entirely. Nothing is removed from null, empty
    or short texts; long texts are processed in blocks. Rows that share an id count as one document,
    not as duplicates of each other.

    A stem seen in more than `max_variants` distinct contexts is distributed across all buckets.
    """
    if not 16 <= min_bytes <= 1_000:
        raise ValueError(f"min_bytes must lie between 16 and 1,000, not {min_bytes}")
    with shuffle_cleanup_scope(docs.sparkSession):
        texts = document_texts(docs, carry)
        spans = _find_repeated_spans(
            texts.select("doc_id", "text"), min_bytes, max_variants
        )

    def remove_partition_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_remove_spans(batch, as_text) for batch in text_batches(batches))

    schema = (
        f"{texts.drop('text').schema.toDDL()}, n_bytes long,"
        f" removed array<struct<start: int, stop: int>>, kept {'string' if as_text else 'binary'}"
    )
    return unpack_carried(
        texts.join(spans, "doc_id", "left").mapInArrow(remove_partition_spans, schema)
    )
