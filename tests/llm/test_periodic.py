"""Test periodic run detection against a brute-force search. All texts are synthetic."""

import random
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from taglens.llm.periodic import RunRule, collapse_runs, find_runs, runs
from taglens.llm.periodic.tiles import split_into_tiles, find_runs_in_tiles, z_function
from tests.helpers import rows_of
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    words_in,
)


def reference_runs(words, rule=RunRule()):
    """Return a sorted list of (start, period, length) tuples, one per run."""
    periods = {}
    for period in range(1, len(words) // rule.min_repeats + 1):
        start = 0
        for is_match, group in groupby(map(str.__eq__, words, words[period:])):
            n = len(list(group))
            if is_match and n + period >= rule.shortest(period):
                periods.setdefault((start, n + period), period)
            start += n
    return sorted(
        (start, period, length) for (start, length), period in periods.items()
    )


def remove_repeated_words(words, detected_runs):
    dropped_indices = {
        start + offset
        for start, period, length in detected_runs
        for offset in range(period, length)
    }
    return [word for index, word in enumerate(words) if index not in dropped_indices]


def make_nested_repeats(rng, depth):
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    pattern = [
        word
        for _ in range(rng.randint(1, 2))
        for word in make_nested_repeats(rng, depth - 1)
    ]
    return (pattern * 7)[: rng.randint(len(pattern), 6 * len(pattern))] + rng.choices(
        "abcd", k=1
    )


def make_fibonacci_text(min_words):
    previous, current = "a", "ab"
    while len(current) < min_words:
        previous, current = current, current + previous
    return " ".join(current)


@given(st.lists(st.integers(0, 1), min_size=1, max_size=40), st.integers(0, 5))
def test_z_function_returns_common_prefix_lengths(words, boundary):
    def common_prefix_length(shift):
        pairs = list(zip(words[boundary:], words[boundary + shift :]))
        return next(
            (i for i, (left, right) in enumerate(pairs) if left != right), len(pairs)
        )

    assert z_function(words, boundary, 12) == [
        0,
        *map(common_prefix_length, range(1, 12)),
    ]


@given(st.randoms(), st.integers(1, 14), st.integers(3, 5))
def test_finds_all_runs_with_one_tile_per_octave(rng, min_words, min_repeats):
    words = make_nested_repeats(rng, 2)
    rule = RunRule(min_words, min_repeats)
    tiles = split_into_tiles(
        pa.record_batch({"doc_id": [0], "text": [" ".join(words)]}), rule, 10_000
    )
    actual = [
        row for batch in tiles for row in find_runs_in_tiles(batch, rule).to_pylist()
    ]
    actual = [
        (row["start"], row["period"], row["end"] - row["start"]) for row in actual
    ]
    assert sorted(actual) == reference_runs(words, rule)


@pytest.mark.parametrize(
    ("rule", "tile_words"), [(RunRule(), 4_096), (RunRule(), 1), (RunRule(20, 3), 50)]
)
def test_collapse_runs_matches_brute_force(spark, monkeypatch, rule, tile_words):
    monkeypatch.setattr(runs, "SPREAD_BYTES", 500)
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        make_fibonacci_text(900),
        "a a a a a b " * 9,
        "a b a b a b a b c b c b c b c",
    ]
    texts += [" ".join(make_nested_repeats(rng, 3)) for _ in range(150)]
    result = collapse_runs(documents(spark, texts), rule, tile_words)
    actual = collect_by_id(result, "runs", "collapsed", "n_words", "n_dropped")
    assert len(actual) == len(texts)
    for doc_id, words in enumerate(map(words_in, texts)):
        detected_runs, collapsed, n_words, n_dropped = actual[doc_id]
        expected = reference_runs(words, rule)
        assert list(map(tuple, detected_runs)) == expected
        assert words_in(collapsed) == remove_repeated_words(words, expected)
        assert (n_words, n_words - n_dropped) == (len(words), len(words_in(collapsed)))


def test_collapse_runs_removes_only_repeats(spark):
    texts = [
        "\tTitle\n\n" + "buy now\n" * 5 + "\nThe  end. ",
        generate_prose(1, 200),
        None,
    ]
    docs = documents(spark, texts).selectExpr("*", "'en' AS lang", "7 AS runs")
    actual = collect_by_id(
        collapse_runs(docs, carry=["lang", "runs"]), "collapsed", "lang"
    )
    expected = ["\tTitle\n\nbuy now\n\nThe  end. ", texts[1], ""]
    assert actual == {doc_id: (text, "en") for doc_id, text in enumerate(expected)}


def test_merges_runs_of_any_period_across_tiles_in_large_document(spark):
    passage = " ".join(f"w{n}" for n in range(70_001))
    text = f"first {f'{passage} ' * 9}then {'again ' * 400_000}last"
    assert len(text) > runs.SPREAD_BYTES
    expected = [(0, 1, 630_009, 70_001), (0, 630_011, 400_000, 1)]
    assert rows_of(find_runs(documents(spark, [text]))) == expected


def test_run_rule_requires_at_least_three_repeats():
    with pytest.raises(ValueError, match="three"):
        RunRule(min_repeats=2)
