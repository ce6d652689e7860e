"""Test importance weights against reference counts, and selection against held-out labels."""

import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from taglens.functions.draws import HASH_RANGE, splitmix64, ticket
from taglens.llm.corpus import read_table
from taglens.llm.importance import gumbel_top_k, importance_weights
from taglens.llm.jobs import quality_selection
from taglens.operators.buckets import assign_buckets
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    keep_rate_by_quality,
    generate_prose,
)


def ngrams(text):
    tokens = re.findall(
        rb"[a-z0-9\x80-\xff]+|[^a-z0-9\x80-\xff\s]+", (text or "").encode().lower()
    )
    return [*tokens, *pairwise(tokens)]


def test_weights_match_exact_counts_without_hash_collisions(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 30), generate_prose(2, 30)]
    target_ids = [7, 14]
    n_features, prior = 2**20, 1e-4
    raw_counts = Counter(gram for text in texts for gram in ngrams(text))
    target_counts = Counter(
        gram for doc_id in target_ids for gram in ngrams(texts[doc_id])
    )

    def log_ratio(gram):
        raw_prob = (raw_counts[gram] + 1) / (raw_counts.total() + n_features)
        prior_mass = prior * n_features
        return math.log(
            (target_counts[gram] + prior_mass * raw_prob)
            / (target_counts.total() + prior_mass)
            / raw_prob
        )

    target_ids_df = spark.createDataFrame(
        [(7,), (7,), (14,), (None,), (999,)], "doc_id long"
    )
    weights = importance_weights(
        documents(spark, texts), target_ids_df, n_features, prior
    )
    for doc_id, actual in collect_by_id(weights, "n_ngrams", "log_weight").items():
        grams = ngrams(texts[doc_id])
        assert actual == pytest.approx((len(grams), sum(map(log_ratio, grams))))


def feature_counts(text, n_features):
    words = [gram for gram in ngrams(text) if isinstance(gram, bytes)]
    unigram_hashes = np.array(
        [xxhash.xxh3_64_intdigest(word) for word in words], np.uint64
    )
    hashes = np.concatenate(
        [unigram_hashes, splitmix64(unigram_hashes[:-1]) + unigram_hashes[1:]]
    )
    return np.bincount(assign_buckets(hashes, n_features), minlength=n_features)


def test_quality_selection_matches_dense_reference(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    rows = docs.select(
        "doc_id", "text", ticket("doc_id", lit("gumbel"), seed=42)
    ).collect()
    doc_ids, texts, hashes = zip(*rows)
    quality = dict(labels.select("doc_id", "quality").dropna().collect())
    counts = np.array([feature_counts(text, 10_000) for text in texts])
    raw_probs = (counts.sum(axis=0) + 1) / (counts.sum() + 10_000)
    target_counts = (
        counts[[quality.get(doc_id) == 1 for doc_id in doc_ids]].sum(axis=0)
        + 100_000 * raw_probs
    )
    noise = -np.log(-np.log((np.array(hashes) + 0.5) / HASH_RANGE))
    keys = counts @ np.log(target_counts / target_counts.sum() / raw_probs) + noise
    threshold = np.sort(keys)[-round(np.mean(list(quality.values())) * len(keys))]
    expected = {
        doc_id: (pytest.approx(key), key >= threshold)
        for doc_id, key in zip(doc_ids, keys)
    }
    assert collect_by_id(quality_selection(spark, data_dir), "key", "kept") == expected


def test_gumbel_top_k_breaks_ties_by_doc_id(spark):
    # With a weight this large, the noise is lost to floating-point rounding and all keys tie.
    weights = spark.range(10).selectExpr("9 - id AS doc_id", "1e30 AS log_weight")
    actual = collect_by_id(gumbel_top_k(weights, share=0.3), "rank", "kept")
    assert actual == {doc_id: (doc_id + 1, doc_id < 3) for doc_id in range(10)}


def test_gumbel_top_k_samples_exactly_k_rows_proportional_to_weight(spark):
    weights = spark.range(100_000).selectExpr(
        "id AS doc_id", "id % 2 * ln(3) AS log_weight"
    )
    ranked = gumbel_top_k(weights, share=0.02).toArrow().to_pandas().sort_values("rank")
    assert list(ranked["rank"]) == list(range(1, 100_001))
    assert ranked.key.is_monotonic_decreasing
    assert np.flatnonzero(ranked.kept).tolist() == list(range(2_000))
    assert (ranked.doc_id[ranked.kept] % 2).mean() == pytest.approx(0.75, abs=0.03)


def test_selection_generalizes_to_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    target_ids_df = labels.where("quality = 1 AND doc_id % 2 = 0")
    ranked = gumbel_top_k(
        importance_weights(docs, target_ids_df, max_target_docs=1_500), share=0.85
    )
    keep_rates = keep_rate_by_quality(
        ranked.join(labels.where("doc_id % 2 = 1"), "doc_id")
    )
    assert keep_rates[1] > 0.93
    assert keep_rates[0] < 0.35
