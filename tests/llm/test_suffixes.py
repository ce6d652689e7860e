"""Test substring deduplication against a brute-force sliding-window reference."""

import os
import random
from hashlib import sha256
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from taglens.llm.jobs import repeated_passages
from taglens.llm.suffixes import anchors, remove_repeats, runs
from taglens.llm.suffixes.loser_tree import merge_runs
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_prose,
)


def brute_force(texts, window_size):
    """Return the removed spans and remaining bytes for each document."""
    seen, expected = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        is_removed = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                is_removed[start : start + window_size] = b"\1" * window_size
            seen.add(data[start : start + window_size])
        segments = groupby(range(len(data)), is_removed.__getitem__)
        spans = [list(offsets) for removed, offsets in segments if removed]
        kept_bytes = bytes(
            byte for byte, removed in zip(data, is_removed) if not removed
        )
        expected[doc_id] = [(span[0], span[-1] + 1) for span in spans], kept_bytes
    return expected


def make_repetitive_corpus():
    rng = random.Random(1)
    passage = generate_prose(1, 60)
    line = generate_prose(2, 10)
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 99,
        "x" * 100,
        "x" * 101,
        "\0" * 150,
        "ab" * 90,
        passage * 3,
    ]
    texts += [passage[:99], passage[200:300], passage[:60], passage[60:120]]
    texts += [
        generate_prose(n, n % 30) + passage + generate_prose(-n, n % 7)
        for n in range(10, 60)
    ]
    texts += [
        generate_prose(n % 9, 12) + line + generate_prose(n % 11, 12)
        for n in range(100, 200)
    ]
    texts += [
        replace_random_words(generate_prose(3, 200), rng, n % 12) for n in range(40)
    ]
    rng.shuffle(texts)
    return {7 * index - 100: text for index, text in enumerate(texts)}


@given(
    st.lists(st.lists(st.text("ab\0", max_size=6), min_size=1), min_size=1, max_size=9)
)
def test_loser_tree_merges_in_order_with_common_prefix_lengths(string_lists):
    def add_lcp_lengths(strings):
        pairs = zip([b"", *strings], strings)
        return [(pair[1], len(os.path.commonprefix(pair))) for pair in pairs]

    sorted_runs = [
        sorted(string.encode() for string in strings) for strings in string_lists
    ]
    merged = merge_runs([iter(add_lcp_lengths(run)) for run in sorted_runs])
    iterators = list(map(iter, sorted_runs))
    actual = [
        (next(iterators[run_index]), lcp_length) for run_index, lcp_length in merged
    ]
    assert actual == add_lcp_lengths(
        sorted(string for run in sorted_runs for string in run)
    )


@pytest.mark.parametrize(
    "max_variants", [2_000, 0], ids=["by anchor", "every stem crowded"]
)
def test_remove_repeats_matches_brute_force(spark, max_variants):
    texts = make_repetitive_corpus()
    result = remove_repeats(documents(spark, texts), max_variants=max_variants)
    assert collect_by_id(result, "removed", "kept") == brute_force(texts, 100)


def test_remove_repeats_with_small_blocks_and_binary_alphabet(spark, monkeypatch):
    monkeypatch.setattr(anchors, "BYTES_PER_BLOCK", 700)
    monkeypatch.setattr(anchors, "WINDOWS_IN_CACHE", 64)
    monkeypatch.setattr(runs, "SUFFIXES_PER_SORT", 90)
    rng = random.Random(2)
    texts = {
        doc_id: "".join(rng.choices("a\0", k=rng.randrange(2_000)))
        for doc_id in range(30)
    }
    result = remove_repeats(documents(spark, texts), min_bytes=17, max_variants=40)
    assert collect_by_id(result, "removed", "kept") == brute_force(texts, 17)


def test_drops_multibyte_character_split_by_span_boundary(spark):
    prefix = generate_prose(4, 40)
    result = remove_repeats(
        documents(spark, [f"{prefix}é", f"{prefix}èx"]), as_text=True
    )
    assert collect_by_id(result, "kept") == {0: (f"{prefix}é",), 1: ("x",)}


def test_repeated_passages_matches_brute_force_on_generated_documents(spark, data_root):
    table = pq.read_table(data_root / "sf0.001/documents.parquet").to_pydict()
    texts = dict(zip(table["doc_id"], table["text"]))
    expected = {
        doc_id: (
            sum(stop - start for start, stop in spans),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in brute_force(texts, 100).items()
    }
    result = repeated_passages(spark, str(data_root / "sf0.001"))
    assert collect_by_id(result, "n_removed", "n_spans", "kept_sha256") == expected
