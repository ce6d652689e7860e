"""Store token ids in ORC files laid out for parallel reads and data skipping on `doc_id`.

Rows are sorted by ascending `doc_id` within and across files (in file name order). Min/max
statistics per file, stripe and row group therefore prune range scans, and a Bloom filter per row
group prunes point lookups. Ids use ORC's integer run-length encoding. A stripe is the unit of read
parallelism.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from taglens.functions.batches import list_lengths
from taglens.llm.corpus import document_texts
from taglens.llm.encoding import END_ID, TOKEN_SCHEMA, WORD_BPE_FILE, encode_texts
from taglens.operators.ranking import running_totals
from taglens.sources.scratch import materialize, shuffle_cleanup_scope


@dataclass(frozen=True)
class OrcLayout:
    """Stripe, index and compression settings for the ORC files."""

    stripe_bytes: int = 16 * 2**20
    rows_per_index_entry: int = 1_000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        """Return the layout as ORC writer options."""
        return {
            "compression": self.compression,
            # Format 0.12 uses RLE v2, which supports bit packing.
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            # Rows are large, so the writer must check the stripe size frequently.
            "orc.rows.between.memory.checks": 100,
            "orc.create.index": True,
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str = WORD_BPE_FILE,
    end_id: int = END_ID,
    layout: OrcLayout = OrcLayout(),
) -> DataFrame:
    """Tokenize each text, append `end_id`, and write (doc_id, n_tokens, ids) to a new directory.

    Returns a DataFrame that reads the written files. A null or empty text encodes to just `end_id`,
    and rows with the same id are treated as one document. Fails if `path` already exists.
    """
    spark = docs.sparkSession
    with shuffle_cleanup_scope(spark):
        encoded = encode_texts(
            document_texts(docs).orderBy("doc_id"), tokenizer_file, end_id
        )
        encoded.write.options(**layout.options()).orc(path)
    return read_token_files(spark, path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read (doc_id, n_tokens, ids). Filters on `doc_id` are pushed down to the ORC indexes."""
    return spark.read.schema(TOKEN_SCHEMA).orc(path)


def token_manifest(tokens: DataFrame) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids_crc32), locating each document in the token stream.

    The checksum is the CRC-32 of the document's token ids as little-endian 32-bit integers.
    """

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            n_tokens = list_lengths(batch["ids"]).astype(np.int64)
            ids = batch["ids"].flatten().to_numpy().astype("<i4", copy=False)
            crcs = [
                zlib.crc32(token_ids)
                for token_ids in np.split(ids, np.cumsum(n_tokens)[:-1])
            ]
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": n_tokens,
                "ids_crc32": crcs,
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, n_tokens long, ids_crc32 long"
    checksums = materialize(
        tokens.select("doc_id", "ids").mapInArrow(compute_checksums, schema)
    )
    return running_totals(checksums, [], ["doc_id"], ["n_tokens"]).select(
        "doc_id", expr("n_tokens_so_far - n_tokens AS start"), "n_tokens", "ids_crc32"
    )
