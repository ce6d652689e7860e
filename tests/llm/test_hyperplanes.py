"""Test near-duplicate vector detection against all-pairs cosine similarity."""

import math
import re

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from taglens.llm import hyperplanes
from taglens.llm.hyperplanes import SignHashing, near_duplicate_vectors
from tests.helpers import get_initial_plan
from tests.llm.samples import collect_by_id

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(vectors, labels):
    """Return each vector's neighbour count and the minimum index in its connected component."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    min_ids = np.arange(len(vectors))
    while (
        min_ids != (next_ids := np.where(adjacency, min_ids, len(vectors)).min(axis=1))
    ).any():
        min_ids = next_ids
    return dict(enumerate(zip(adjacency.sum(axis=1) - 1, min_ids)))


@pytest.mark.parametrize("tile_rows", [1_024, 16], ids=["whole cells", "tiled cells"])
def test_link_counts_and_components_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 32))
    angles = np.arange(9)[:, None] * 0.3
    vectors = np.vstack(
        [
            centres[rng.integers(40, size=200)] + rng.normal(size=(200, 32)) * 0.27,
            centres[0] + rng.normal(size=(150, 32)) * 0.05,
            centres[[0] * 30 + [1] * 3],
            centres[[1]] * 4,
            np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1],
        ]
    )
    vectors = rng.permutation(vectors).astype(np.float32).astype(float)
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    df = spark.createDataFrame(
        list(zip(range(1_000), vectors.tolist(), labels.tolist())), SCHEMA
    )
    result = near_duplicate_vectors(df, recall=0.99999, tile_rows=tile_rows)
    assert collect_by_id(result, "n_links", "component_id") == brute_force(
        vectors, labels
    )


def test_invalid_or_unlabelled_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(vector, 1) for vector in invalid_vectors * 2] + [([1.0, 0.0], None)] * 2
    rows += [([1.0, 0.0, 0.0], 1), ([1.0, 0.0], 2)]
    rows += [([1.0, 0.0], 1), ([1.0, -0.0], 1), ([1e30, 0.0], 1)]
    rows_with_ids = [(n, *row) for n, row in enumerate(rows)]
    result = near_duplicate_vectors(spark.createDataFrame(rows_with_ids, SCHEMA))
    expected = {n: (0, n, True) for n in range(16)} | {
        n: (2, 16, n == 16) for n in (16, 17, 18)
    }
    assert collect_by_id(result, "n_links", "component_id", "kept") == expected


def test_skewed_duplicates_are_split_across_partitions_and_embedding_is_never_a_key(
    spark, no_broadcasts, configure, watch_writes, monkeypatch
):
    monkeypatch.setattr(hyperplanes, "COPIES_PER_SLICE", 50)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    plans = watch_writes(lambda df: [get_initial_plan(df)])
    rows = [(n, [1.0, 2.0], 1) for n in range(2_000)] + [(2_000, [1.0, 2.1], 1)]
    result = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA))
    plans.append(get_initial_plan(result))
    assert not re.search(
        r"(partitioning\(|Join \[|keys?=\[)[^\])]*embedding#", "".join(plans)
    )
    actual = collect_by_id(
        result.withColumn("task", spark_partition_id()), "n_links", "task"
    )
    n_links, partition_ids = np.array(list(actual.values())).T
    assert n_links.tolist() == [2_000] * 2_001
    assert np.bincount(partition_ids).max() < 700


@pytest.mark.parametrize("n_vectors", [1_000, 10**9])
def test_recall_at_threshold_holds_across_dataset_sizes(n_vectors):
    bases, _ = np.linalg.qr(np.random.default_rng(6).normal(size=(500, 64, 2)))
    left = bases[:, :, 0]
    right = bases @ [0.93, math.sqrt(1 - 0.93**2)]
    lsh = SignHashing.sized(n_vectors, threshold=0.93, recall=0.95, seed=1)
    assert 0.92 <= (lsh.codes(left) == lsh.codes(right)).any(axis=1).mean() <= 0.99
