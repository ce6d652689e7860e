"""Encode texts with a `tokenizers` file, caching each distinct word's token ids per worker."""

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from taglens.functions.batches import list_lengths, to_lists
from taglens.llm.arrays import text_batches
from taglens.llm.corpus import document_texts
from taglens.llm.words import Words
from taglens.session import PortableBroadcast

WORD_BPE_FILE = "word_bpe_49k.json"
END_ID = 1

# Size limit of the per-worker word cache. There is no eviction, as frequent words appear early.
MAX_REMEMBERED_BYTES = 40 * 2**20
# Larger batches have a lower ratio of distinct words, so they need fewer lookups per word.
TEXT_BYTES_PER_CALL = 8 * 2**20

IDS_TYPE = pa.list_(pa.int32())
TOKEN_SCHEMA = "doc_id long, n_tokens long, ids array<int>"

# Preprocessing steps of a word-level tokenizer, which lowercases text and drops whitespace.
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# The steps above map each of these letters independently and split them from this punctuation.
LATIN_LETTERS = "".join(re.findall("[A-Za-zÀ-ÖØ-öø-ÿ]", "".join(map(chr, range(256)))))
TRAILING_MARKS = '!"#$%&()*+,-./:;?'


def tokenizer_path(name: str) -> Path:
    """Resolve a tokenizer file against `$TOKENIZER_DIR`, unless `name` includes a directory."""
    return (
        Path(name) if os.path.dirname(name) else Path(os.environ["TOKENIZER_DIR"], name)
    )


def _is_word_level(config: dict) -> bool:
    """Check whether encoding word by word is guaranteed to match encoding the whole text."""
    return (
        (config["normalizer"] or {}).get("normalizers") == WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == WORD_PRE_TOKENIZERS
        and all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )
    )


def _encode(tokenizer: Tokenizer, text: bytes) -> list[int]:
    return tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids


def _normalize_words(words: pa.BinaryArray) -> pa.StringArray:
    """Normalize simple words to improve cache hits: "Word." has the same ids as "word ."."""
    words = words.view(pa.string())
    letters = pc.ascii_rtrim(words, TRAILING_MARKS)
    punctuation = pc.ascii_ltrim(words, LATIN_LETTERS)
    is_simple = pc.equal(pc.binary_join_element_wise(letters, punctuation, ""), words)
    normalized = pc.binary_join_element_wise(pc.ascii_lower(letters), punctuation, " ")
    return pc.if_else(is_simple, normalized, words)


def _concat_token_ids(words: Words, distinct_ids: pa.ListArray) -> pa.ListArray:
    """Assemble each text's token ids from the ids of the distinct words."""
    lengths = words.sum_per_text(list_lengths(distinct_ids))
    return to_lists(distinct_ids.take(words.codes).flatten(), lengths)


class _WordLevelEncoder:
    """Encodes texts using a cache of token ids per word.

    Normalization and pre-tokenization dominate a tokenizer's runtime. Their output is precomputed
    for each Latin letter, so an uncached word made up of those goes straight to the model.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        normalize = tokenizer.normalizer.normalize_str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = {
            ord(letter): pre_tokenize(normalize(letter))[0][0]
            for letter in LATIN_LETTERS
        }
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], IDS_TYPE)

    def _encode_word(self, word: bytes) -> list[int]:
        text = word.decode(errors="replace")
        if not (word.isalpha() and word.islower()):
            if text.strip(LATIN_LETTERS):
                return _encode(self._tokenizer, word)
            text = text.translate(self._spelling)
        return [token.id for token in self._model.tokenize(text)]

    def _look_up(self, words: pa.BinaryArray) -> pa.ListArray:
        positions = pc.index_in(self._words, words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = pa.array(map(self._encode_word, np.asarray(new_words)), IDS_TYPE)
        ids = pa.concat_arrays([self._ids.filter(positions.is_valid()), new_ids])
        if self._words.nbytes + self._ids.nbytes < MAX_REMEMBERED_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words = Words.split(texts)
        parts = Words.split(_normalize_words(words.distinct))
        return _concat_token_ids(
            words, _concat_token_ids(parts, self._look_up(parts.distinct))
        )


class TextEncoder:
    """Batch text encoder that produces the same ids as `encode(text, add_special_tokens=False)`.

    The tokenizer is loaded lazily. In a `PortableBroadcast`, the word cache is reused across tasks.
    """

    def __init__(self, tokenizer_file: str):
        self._definition = tokenizer_path(tokenizer_file).read_text(encoding="utf-8")
        self._is_word_level = _is_word_level(json.loads(self._definition))

    @cached_property
    def _encode_all(self) -> Callable[[pa.Array], pa.ListArray]:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_uncached(texts: pa.Array) -> pa.ListArray:
            raw_texts = texts.cast(pa.binary()).to_pylist()
            return pa.array([_encode(tokenizer, text) for text in raw_texts], IDS_TYPE)

        return _WordLevelEncoder(tokenizer) if self._is_word_level else encode_uncached

    def encode(self, texts: pa.Array, end_id: int = END_ID) -> pa.ListArray:
        """Return the token ids of each text, with `end_id` appended."""
        ids = self._encode_all(texts)
        lengths = list_lengths(ids)
        return to_lists(
            np.insert(ids.flatten(), np.cumsum(lengths), end_id), lengths + 1
        )


def encode_texts(texts: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encode the output of `document_texts` as (doc_id, n_tokens, ids), preserving row order."""
    encoder = PortableBroadcast(texts.sparkSession, TextEncoder(tokenizer_file))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, TEXT_BYTES_PER_CALL):
            ids = encoder.value.encode(batch["text"], end_id)
            n_tokens = list_lengths(ids).astype(np.int64)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": n_tokens, "ids": ids}
            )

    return texts.mapInArrow(encode_partition, TOKEN_SCHEMA)


def encode_documents(docs: DataFrame, tokenizer_file: str = WORD_BPE_FILE) -> DataFrame:
    """Return (doc_id, n_tokens, ids) per document. A null or empty text yields only `END_ID`."""
    return encode_texts(document_texts(docs), tokenizer_file, END_ID)


def token_lengths(docs: DataFrame, tokenizer_file: str = WORD_BPE_FILE) -> DataFrame:
    """Return (doc_id, n_tokens): each document's length in a token file, including `END_ID`."""
    encoder = PortableBroadcast(docs.sparkSession, TextEncoder(tokenizer_file))

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, TEXT_BYTES_PER_CALL):
            n_tokens = list_lengths(encoder.value.encode(batch["text"])).astype(
                np.int64
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": n_tokens})

    return document_texts(docs).mapInArrow(count_tokens, "doc_id long, n_tokens long")
