"""Count words and map them to the *units* used for clustering.

Each frequent word gets its own unit. Rare words have too little context to be clustered
individually, so they share a unit with words that have the same suffix. Unit 0 marks the boundary
between texts.

Only the *listed* words are broadcast to tasks. The rest are resolved by the `lookup` module.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length, lit, pmod, row_number, xxhash64

from taglens.llm.arrays import get_string_buffers, text_batches
from taglens.llm.words import Words
from taglens.operators.buckets import assign_buckets

ENDING_BYTES = 3
N_ENDINGS = 2_048
MIN_CLUSTERED_COUNT = 10

# These two limits cap the broadcast size. All other words use the distributed lookup table.
MAX_LISTED_WORDS = 100_000
MAX_LISTED_BYTES = 64

NUMBERING_GROUPS = 4_096


def count_words(texts_df: DataFrame) -> DataFrame:
    """Return (word, n) for each distinct word, lowercasing ASCII letters only."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            words = Words.split(batch["text"], lower=True)
            yield pa.record_batch(
                {"word": words.distinct, "n": np.bincount(words.codes)}
            )

    partial_df = texts_df.select("text").mapInArrow(
        count_partition, "word binary, n long"
    )
    return partial_df.groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words and their counts. The first `n_clustered` each get their own unit."""

    words: pa.BinaryArray
    counts: np.ndarray
    n_clustered: int

    @classmethod
    def of(cls, word_counts_df: DataFrame, max_frequent: int) -> Self:
        """Build from the (word, n) rows with the highest counts, breaking ties by word.

        The lexicon is truncated if it would contain more than `max_frequent` frequent words.
        """
        top = (
            word_counts_df.filter(length("word") <= MAX_LISTED_BYTES)
            .orderBy(desc("n"), "word")
            .limit(MAX_LISTED_WORDS)
            .toArrow()
        )
        counts = top["n"].to_numpy()
        n_clustered = int((counts >= MIN_CLUSTERED_COUNT).sum())
        if n_clustered > max_frequent:
            top = top[:max_frequent]
            counts = counts[:max_frequent]
            n_clustered = max_frequent
        return cls(top["word"].combine_chunks().cast(pa.binary()), counts, n_clustered)

    @property
    def n_units(self) -> int:
        """Number of listed units: the boundary, listed frequent words and suffix buckets."""
        return 1 + self.n_clustered + N_ENDINGS

    def look_up(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit and count, falling back to its suffix unit and 0 if unlisted."""
        rank = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        data, offsets = get_string_buffers(words)
        suffixes = np.zeros(len(words), np.int64)
        for i in range(1, ENDING_BYTES + 1):
            suffixes = suffixes << 8 | data[np.maximum(offsets[1:] - i, offsets[:-1])]
        suffix_ids = self.n_clustered + assign_buckets(suffixes, N_ENDINGS)
        units = 1 + np.where(rank < self.n_clustered, rank, suffix_ids)
        return units, np.append(self.counts, 0)[rank]

    def unlisted_units(self, word_counts_df: DataFrame) -> DataFrame:
        """Return (word, unit) for each unlisted frequent word, with unit IDs >= `n_units`."""
        frequent_df = word_counts_df.filter(col("n") >= MIN_CLUSTERED_COUNT)
        if len(self.words):
            n = int(self.counts[-1])
            last_word = lit(self.words[-1].as_py())
            is_past_cutoff = (col("n") < n) | (col("n") == n) & (
                col("word") > last_word
            )
            frequent_df = frequent_df.filter(
                is_past_cutoff | (length("word") > MAX_LISTED_BYTES)
            )
        bucket = pmod(xxhash64("word"), lit(NUMBERING_GROUPS))
        row_idx = (
            row_number().over(Window.partitionBy(bucket).orderBy("word")).cast("long")
            - 1
        )
        unit = self.n_units + row_idx * NUMBERING_GROUPS + bucket
        return frequent_df.select("word", unit.alias("unit"))
