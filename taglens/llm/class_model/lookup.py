"""Look up words missing from the broadcast lexicon without exploding to one row per token.

Texts are dictionary-encoded and stored as one row per batch. Each batch sends its distinct unlisted
words as one packed request per hash bucket of the lookup table, and receives one packed response
from each. A bucket loads only its shard of the table and streams the requests, so a word requested
by every batch does not cause memory pressure.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from taglens.functions.batches import list_lengths, to_lists
from taglens.llm.arrays import (
    compress,
    decompress,
    lengths_to_offsets,
    text_batches,
    to_binary_array,
)
from taglens.llm.class_model.lexicon import Lexicon
from taglens.llm.words import Words
from taglens.operators.buckets import bucket_count
from taglens.session import PortableBroadcast, shuffle_partitions
from taglens.sources.scratch import materialize

WORDS_PER_BUCKET = 1_000_000
# Lookup requests are processed in chunks of roughly this many bytes.
BYTES_PER_STEP = 16 * 2**20

# `units` and `counts` hold lexicon values per distinct word. `asked` indexes the unlisted words.
ARRAY_TYPES = {
    "doc_ids": np.int64,
    "lengths": np.int64,
    "codes": np.int32,
    "units": np.int32,
    "counts": np.int64,
    "asked": np.int32,
}


@dataclass(frozen=True)
class DictionaryEncodedTexts:
    """A batch of encoded texts. `values` holds each distinct word's lookup result, or 0 if none."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    codes: np.ndarray
    units: np.ndarray
    counts: np.ndarray
    values: np.ndarray

    @classmethod
    def each(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[Self]:
        """Deserialize each batch of texts in a partition of `WordLookup.answered`."""
        for row in (row for batch in batches for row in batch.to_pylist()):
            arrays = {
                name: decompress(row[name], dtype)
                for name, dtype in ARRAY_TYPES.items()
            }
            values = np.zeros(len(arrays["units"]), np.int64)
            values[arrays.pop("asked")] = np.frombuffer(
                b"".join(row["answers"] or ()), np.int64
            )
            yield cls(**arrays, values=values)

    def stream(self, word_values: np.ndarray) -> np.ndarray:
        """Map each token to its word's value, with a 0 boundary before, between and after texts."""
        return np.insert(word_values[self.codes], lengths_to_offsets(self.lengths), 0)


def _pack_words(
    words: pa.BinaryArray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, pa.RecordBatch]:
    """Hash words into buckets; return the sort order, bucket sizes and (bucket, words) rows."""
    hashes = np.fromiter(
        map(zlib.crc32, words.to_numpy(zero_copy_only=False)), np.int64, len(words)
    )
    buckets = (hashes % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    bucket_ids, counts = np.unique(buckets, return_counts=True)
    # Words never contain spaces, so a space is a safe delimiter.
    joined = pc.binary_join(to_lists(words.take(order), counts), b" ")
    return (
        order,
        counts,
        pa.record_batch({"bucket": bucket_ids.astype(np.int32), "words": joined}),
    )


def _unpack_words(rows: list[dict]) -> pa.ListArray:
    return pc.split_pattern(
        pa.array([row["words"] for row in rows], pa.large_binary()), b" "
    )


def _build_lookup_response(
    table_rows: list[dict], questions: list[dict]
) -> pa.RecordBatch:
    keys = _unpack_words(table_rows).flatten()
    requested = _unpack_words(questions)
    values = np.append(
        np.frombuffer(b"".join(row["values"] for row in table_rows), np.int64), 0
    )
    indices = pc.index_in(requested.flatten(), keys).fill_null(len(keys)).to_numpy()
    responses = to_binary_array(
        values[indices], lengths_to_offsets(list_lengths(requested))
    )
    routing_keys = {
        name: [row[name] for row in questions] for name in ("batch", "bucket")
    }
    return pa.record_batch({**routing_keys, "answer": responses})


def _process_lookup_requests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Resolve each bucket's lookup requests. Its lookup table rows must precede its requests."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, bucket in groupby(rows, itemgetter("bucket")):
        table_rows, requests, n_bytes = [], [], 0
        for row in bucket:
            (table_rows if row["batch"] is None else requests).append(row)
            n_bytes += 0 if row["batch"] is None else len(row["words"])
            if n_bytes >= BYTES_PER_STEP:
                yield _build_lookup_response(table_rows, requests)
                requests, n_bytes = [], 0
        if requests:
            yield _build_lookup_response(table_rows, requests)


@dataclass(frozen=True)
class WordLookup:
    """Dictionary-encoded text batches (`coded`) with lookup requests split across `n_buckets`."""

    coded: DataFrame
    n_buckets: int

    @classmethod
    def of(
        cls, texts_df: DataFrame, lexicon: PortableBroadcast[Lexicon], n_words: int
    ) -> Self:
        """Encode the texts once for reuse with any lookup table of up to `n_words` words."""
        n_buckets = bucket_count(texts_df.sparkSession, n_words, WORDS_PER_BUCKET)

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in text_batches(batches):
                words = Words.split(batch["text"], lower=True)
                doc_ids = batch["doc_id"].to_numpy()
                units, counts = lexicon.value.look_up(words.distinct)
                unlisted = np.flatnonzero(counts == 0)
                order, _, requests = _pack_words(
                    words.distinct.take(unlisted), n_buckets
                )
                arrays = (
                    doc_ids,
                    words.lengths,
                    words.codes,
                    units,
                    counts,
                    unlisted[order],
                )
                blobs = {
                    name: [compress(array.astype(dtype))]
                    for (name, dtype), array in zip(ARRAY_TYPES.items(), arrays)
                }
                request_list = to_lists(
                    requests.to_struct_array(), np.array([len(requests)])
                )
                yield pa.record_batch(
                    {"batch": doc_ids[:1], **blobs, "questions": request_list}
                )

        array_fields = ", ".join(f"{name} binary" for name in ARRAY_TYPES)
        schema = f"batch long, {array_fields}, questions array<struct<bucket: int, words: binary>>"
        return cls(
            materialize(texts_df.mapInArrow(encode_partition, schema)), n_buckets
        )

    def answered(self, lookup_df: DataFrame) -> DataFrame:
        """Join lookup results onto the encoded batches, for use with `DictionaryEncodedTexts.each`.

        `lookup_df` holds (word, value) rows, and all values must be positive.
        """
        n_buckets = self.n_buckets

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                order, counts, rows = _pack_words(batch["word"], n_buckets)
                values = batch["value"].to_numpy().astype(np.int64)[order]
                yield rows.append_column(
                    "values", to_binary_array(values, lengths_to_offsets(counts))
                )

        packed_df = lookup_df.mapInArrow(
            pack_partition, "bucket int, words binary, values binary"
        )
        responses_df = (
            self.coded.select("batch", inline("questions"))
            .unionByName(packed_df, allowMissingColumns=True)
            .repartitionById(shuffle_partitions(self.coded.sparkSession), "bucket")
            .sortWithinPartitions("bucket", "batch")
            .mapInArrow(
                _process_lookup_requests, "batch long, bucket long, answer binary"
            )
            .groupBy("batch")
            .agg(
                expr(
                    "sort_array(collect_list(struct(bucket, answer))).answer AS answers"
                )
            )
        )
        # Force a sort-merge join: responses grow with the corpus and are far larger than their
        # compressed size suggests.
        return self.coded.drop("questions").join(
            responses_df.hint("merge"), "batch", "left"
        )
