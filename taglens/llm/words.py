"""Split a batch of texts into dictionary-encoded words within a task."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from taglens.functions.batches import list_lengths
from taglens.llm.arrays import segment_sums


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: `codes` indexes `distinct`, and `lengths` counts words per text."""

    distinct: pa.BinaryArray
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, lengths: np.ndarray) -> Self:
        """Dictionary-encode a flat array of words, given the word count of each text."""
        encoded = words.cast(pa.binary()).dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), lengths.astype(np.int64)
        )

    @classmethod
    def split(cls, texts: pa.Array, lower: bool = False) -> Self:
        """Split texts on ASCII whitespace, first lowercasing ASCII letters if `lower` is set."""
        parts = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
        flat = parts.flatten()
        is_word = pc.binary_length(flat).to_numpy() > 0
        if is_word.all():
            return cls.of(flat, list_lengths(parts))
        return cls.of(flat.filter(is_word), segment_sums(is_word, list_lengths(parts)))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, in order."""
        digests = map(
            xxhash.xxh3_64_intdigest, self.distinct.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(digests, np.uint64, len(self.distinct))[self.codes]

    def sum_per_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, one value per distinct word, over the words of each text."""
        return segment_sums(word_values[self.codes], self.lengths)
