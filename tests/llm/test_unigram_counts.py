"""Test shared-trie segmentation against a per-word Viterbi reference implementation."""

from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from taglens.llm import unigram_counts
from taglens.llm.encoding import tokenizer_path
from taglens.llm.unigram_counts import STEPS_PER_NAT, UnigramModel, count_unigram_tokens
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    generate_prose,
    words_in,
)


def viterbi(word, log_probs):
    """Return the negative log probability and token count of a word's best segmentation."""
    fallback_cost = unigram_counts.FALLBACK_PENALTY - min(log_probs.values(), default=0)
    costs = {bytes([byte]): fallback_cost for byte in range(256)}
    costs |= {piece.encode(): -log_prob for piece, log_prob in log_probs.items()}
    data = f"▁{word}".encode()
    max_piece_len = max(map(len, costs))
    best = [(0, 0)]
    for stop in range(1, len(data) + 1):
        starts = [
            i
            for i in range(max(0, stop - max_piece_len), stop)
            if data[i:stop] in costs
        ]
        best.append(
            min((best[i][0] + costs[data[i:stop]], best[i][1] + 1) for i in starts)
        )
    return best[-1]


@settings(deadline=None)
@given(
    st.dictionaries(st.text("abé▁", min_size=1, max_size=4), st.integers(-6, -1)),
    st.lists(st.text("abéc", min_size=1, max_size=19), unique=True),
    st.sampled_from([1, 7, unigram_counts.BYTES_BETWEEN_CUTS]),
)
def test_score_words_matches_viterbi_including_ties(log_probs, words, cut_interval):
    with patch.object(unigram_counts, "BYTES_BETWEEN_CUTS", cut_interval):
        counts, scaled_costs = UnigramModel.of(log_probs).score_words(
            pa.array(words, pa.binary())
        )
    assert list(zip(scaled_costs / STEPS_PER_NAT, counts)) == [
        viterbi(word, log_probs) for word in words
    ]


@pytest.mark.parametrize(
    ("part", "times"),
    [("漢字", 400), ("ab", 510), ("ab", 511), ("abéa", 900), ("c", 70_000)],
)
def test_long_word_segmentation_matches_viterbi(part, times):
    log_probs = {
        "▁": -1,
        "漢": -3,
        "漢字": -4,
        "a": -2,
        "b": -2,
        "ab": -4,
        "éaa": -3,
        "aab": -5,
    }
    words = ["ab", part * times, "漢"]
    counts, scaled_costs = UnigramModel.of(log_probs).score_words(
        pa.array(words, pa.binary())
    )
    assert list(zip(scaled_costs / STEPS_PER_NAT, counts)) == [
        viterbi(word, log_probs) for word in words
    ]


def test_document_totals_equal_sum_over_words(spark):
    log_probs = {
        "▁": -1.5,
        "ww": -3,
        "▁same": -4,
        "kalo": -4,
        **dict.fromkeys(SYLLABLES, -2),
    }
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 500)]
    result_df = count_unigram_tokens(
        documents(spark, texts), UnigramModel.of(log_probs)
    )
    for doc_id, actual in collect_by_id(
        result_df, "n_words", "n_tokens", "log_prob"
    ).items():
        scores = [viterbi(word, log_probs) for word in words_in(texts[doc_id])]
        assert actual == (
            len(scores),
            sum(n for _, n in scores),
            -sum(cost for cost, _ in scores),
        )


def test_token_count_approximates_sentencepiece_on_real_vocabulary(spark):
    text = (
        "The quick brown fox jumps over the lazy dog, unsurprisingly. "
        + generate_prose(1, 9)
    )
    tokenizer = SentencePieceProcessor(
        model_file=str(tokenizer_path(unigram_counts.PIECE_MODEL_FILE))
    )
    result_df = count_unigram_tokens(documents(spark, [text]), UnigramModel.load())
    assert result_df.first().n_tokens == pytest.approx(
        len(tokenizer.encode(text)), rel=0.1
    )
