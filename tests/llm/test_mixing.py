"""Test raking against dense iterative proportional fitting (IPF) and check the resulting samples."""

import numpy as np
import pandas as pd
import pytest

from taglens.llm.jobs import BALANCED_MIX, balanced_mix
from taglens.llm.mixing import (
    PowerScaled,
    get_mixing_attributes,
    mix_to_targets,
    share_report,
)
from tests.helpers import get_initial_plan
from tests.llm.samples import collect_by_id

SCHEMA = "doc_id long, source string, n_tokens long"


def test_rates_match_reference_ipf_and_sample_meets_targets(spark):
    rng = np.random.default_rng(8)
    source = rng.choice(3, 20_000, p=[0.6, 0.3, 0.1])
    docs = pd.DataFrame(
        {
            "doc_id": np.arange(len(source)),
            "source": source,
            "lang": (rng.random(len(source)) < 0.2 + 0.25 * source).astype(int),
            "topic": rng.integers(2, size=len(source)),
            "n_tokens": rng.integers(1, 100, len(source)),
        }
    )
    shares = {"source": [0.4, 0.3, 0.3], "lang": [0.5, 0.5], "topic": [0.7, 0.3]}
    tokens = docs.groupby(list(shares)).n_tokens.sum().to_numpy().reshape(3, 2, 2)
    fitted = tokens / tokens.sum()
    for _ in range(100):
        for axis, target_shares in enumerate(shares.values()):
            marginal = fitted.sum(tuple({0, 1, 2} - {axis}), keepdims=True)
            fitted = fitted * np.reshape(target_shares, marginal.shape) / marginal
    expected = (fitted * tokens.sum() / 2 / tokens)[docs.source, docs.lang, docs.topic]

    targets = {
        name: dict(enumerate(target_shares)) for name, target_shares in shares.items()
    }
    mixed = mix_to_targets(
        spark.createDataFrame(docs), targets, max_epochs=9, tolerance=1e-4
    )
    mixed = mixed.toArrow().to_pandas().sort_values("doc_id")
    assert mixed.rate.to_numpy() == pytest.approx(expected, rel=1e-3)
    assert mixed.n_copies.max() > 1
    assert (mixed.n_copies - mixed.rate).abs().max() < 1
    sampled_shares = mixed.n_copies * mixed.n_tokens / (tokens.sum() / 2)
    for name, target_shares in shares.items():
        assert list(sampled_shares.groupby(mixed[name]).sum()) == pytest.approx(
            target_shares, abs=0.02
        )


@pytest.mark.parametrize(
    ("target", "expected"),
    [
        ({"big": 1, None: 1, "absent": 5}, [0.3125, 1.0, 0.0, 0.0, 0.0]),
        (PowerScaled(1.0), [0.5, 0.5, 0.5, 0.0, 0.0]),
    ],
    ids=["scarce, unlisted and absent values", "unchanged shares"],
)
def test_rates_for_edge_case_values(spark, target, expected):
    rows = [
        (0, "big", 800),
        (1, None, 100),
        (2, "other", 100),
        (3, "big", None),
        (4, "empty", 0),
    ]
    rates = collect_by_id(
        mix_to_targets(spark.createDataFrame(rows, SCHEMA), {"source": target}), "rate"
    )
    assert [rates[doc_id][0] for doc_id in range(5)] == expected


def test_reports_only_missed_targets(spark, caplog):
    docs = spark.createDataFrame([(0, "big", 900), (1, None, 100)], SCHEMA)
    targets = {"source": {"big": 1, None: 1}}
    mix_to_targets(docs, targets, token_share=0.2)
    assert "misses" not in caplog.text
    mixed = mix_to_targets(docs, targets)
    assert (
        "source=None gets 100 of 250 tokens, a share of 0.286 instead of 0.5"
        in caplog.text
    )
    assert {row.value: row[2:] for row in share_report(mixed, targets).collect()} == {
        "big": (250, pytest.approx(250), 0.5, pytest.approx(5 / 7), False),
        None: (250, 100, 0.5, pytest.approx(2 / 7), True),
    }


def test_counts_missed_long_tail_targets_regardless_of_size(spark, caplog):
    rows = [(0, "big", 10**9), *((n, f"small{n}", 1) for n in range(1, 31))]
    mix_to_targets(spark.createDataFrame(rows, SCHEMA), {"source": PowerScaled(0.5)})
    assert "misses 30 of its targets" in caplog.text


def test_derives_topics_and_token_counts_only_when_not_provided(spark):
    rows = [
        (0, "nine byte", "law", "7"),
        (1, " \n", None, "many"),
        (2, None, "art", "3"),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, topic string, n_tokens string"
    )
    docs = docs.selectExpr("*", "'en' AS lang", "'web' AS source")

    def collect_attributes(*tables):
        return collect_by_id(get_mixing_attributes(*tables), "topic", "n_tokens")

    assert collect_attributes(docs) == {0: ("law", 7), 1: (None, None), 2: ("art", 3)}
    stored = spark.createDataFrame(
        [(0, 5, 50), (9, 6, 60)], "doc_id long, topic int, n_tokens int"
    )
    assert collect_attributes(docs, stored, stored) == {
        0: (5, 50),
        1: (None, None),
        2: (None, None),
    }
    assert collect_attributes(docs.drop("topic", "n_tokens")) == {
        0: (0, 3),
        1: (0, 0),
        2: (0, 0),
    }


def test_balanced_mix_matches_reference_ipf_with_stored_topics_and_counts(
    spark, tmp_path
):
    rng = np.random.default_rng(4)
    source = rng.choice(3, 5_000, p=[0.5, 0.3, 0.2])
    docs = pd.DataFrame(
        {"doc_id": np.arange(len(source)), "text": "", "source": source}
    )
    docs["lang"] = (rng.random(len(docs)) < 0.25 + 0.1 * source).astype(int)
    docs["topic"] = (rng.random(len(docs)) < 0.3 + 0.15 * docs.lang).astype(int)
    docs["n_tokens"] = rng.integers(1, 100, len(docs))
    docs[["doc_id", "text", "lang", "source"]].to_parquet(
        tmp_path / "documents.parquet"
    )
    docs[["doc_id", "topic"]].to_parquet(tmp_path / "topics.parquet")
    docs[["doc_id", "n_tokens"]].to_parquet(tmp_path / "token_counts.parquet")
    expected_tokens = docs.n_tokens / 2
    for _ in range(50):
        for name, target in BALANCED_MIX.items():
            weights = docs.groupby(name).n_tokens.sum() ** target.exponent
            target_tokens = weights / weights.sum() * docs.n_tokens.sum() / 2
            expected_tokens *= docs[name].map(
                target_tokens / expected_tokens.groupby(docs[name]).sum()
            )
    mixed = balanced_mix(spark, str(tmp_path)).toArrow().sort_by("doc_id")
    assert mixed["rate"].to_pylist() == pytest.approx(
        list(expected_tokens / docs.n_tokens), rel=2e-3
    )


def test_balanced_mix_rebalances_derived_topics_without_python_udfs(
    spark, data_root, watch_writes
):
    plans = watch_writes(lambda df: [get_initial_plan(df)])
    mixed = balanced_mix(spark, str(data_root / "sf0.01"))
    plans.append(get_initial_plan(mixed))
    assert not [
        name for name in ("Python", "Arrow", "Pandas", "RDD") if name in "".join(plans)
    ]
    topics = share_report(mixed, BALANCED_MIX).where("attribute = 'topic'").collect()
    assert [row.missed for row in topics] == [False] * 8


def test_documents_with_equal_attributes_are_sampled_independently_at_same_rate(spark):
    docs = spark.range(2_000).selectExpr(
        "id AS doc_id", "'web' AS source", "5 AS n_tokens"
    )
    actual = collect_by_id(
        mix_to_targets(docs, {"source": PowerScaled(0.5)}), "rate", "kept"
    )
    assert {rate for rate, _ in actual.values()} == {0.5}
    assert sum(is_kept for _, is_kept in actual.values()) == pytest.approx(
        1_000, rel=0.1
    )
