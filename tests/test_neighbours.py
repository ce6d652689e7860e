"""Tests for nearest-neighbour search (checked against brute force) and shared tag counts."""

import numpy as np
import pyarrow as pa
import pytest

from taglens.functions.batches import rows_to_lists
from taglens.operators import neighbours, similarity
from taglens.operators.similarity import count_shared_tags
from tests.helpers import rows_of


def make_points_df(spark, matrix):
    table = pa.table({"node": np.arange(len(matrix)), "weights": rows_to_lists(matrix)})
    return spark.createDataFrame(table).selectExpr(
        "*", f"sequence(1, {matrix.shape[1]}) AS dims"
    )


def true_recall(result, matrix, k):
    sq_distances = np.array([np.square(matrix - point).sum(axis=1) for point in matrix])
    np.fill_diagonal(sq_distances, np.inf)
    pairs = result.pairs.toArrow().to_pandas().sort_values(["node", "rank"])
    assert list(pairs["rank"]) == [*range(1, k + 1)] * len(matrix)
    assert not pairs.duplicated(["node", "neighbour"]).any()
    assert np.allclose(pairs.squared, sq_distances[pairs.node, pairs.neighbour])
    return np.mean(
        pairs.squared <= np.sort(sq_distances)[pairs.node, k - 1] * (1 + 1e-9)
    )


def test_beam_widens_until_target_recall_is_reached(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_SIZE", 100)
    matrix = np.random.default_rng(0).normal(size=(1_500, 8))
    result = neighbours.nearest_neighbours(make_points_df(spark, matrix), k=5, beam=4)
    assert result.beam == 8 and result.recall >= 0.95
    assert true_recall(result, matrix, 5) == pytest.approx(result.recall, abs=0.02)


def test_points_in_nearly_empty_cells_get_k_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_SIZE", 6)
    matrix = np.random.default_rng(1).normal(size=(40, 3))
    result = neighbours.nearest_neighbours(
        make_points_df(spark, matrix), k=7, beam=1, min_recall=0
    )
    assert true_recall(result, matrix, 7) == 1


@pytest.mark.parametrize("n_points", [0, 1, 3])
def test_returns_all_pairs_when_fewer_than_k_points(spark, n_points):
    result = neighbours.nearest_neighbours(
        make_points_df(spark, np.zeros((n_points, 2))), k=5
    )
    expected = [(a, b, 0) for a in range(n_points) for b in range(n_points) if a != b]
    assert rows_of(result.pairs, "node", "neighbour", "squared") == expected


def test_duplicate_points_respect_cell_size_and_beam_limits(spark):
    points = spark.range(30_000).selectExpr(
        "id AS node",
        "array(if(id % 2 = 0, 5000000, id % 99)) AS dims",
        "array(1D) AS weights",
    )
    probes = neighbours._find_probe_cells(points, 30_000, beam=3, on_sphere=True)
    members = probes.where("rank = 1")
    assert (
        members.groupBy("cell")
        .count()
        .where(f"count > {neighbours.CELL_SIZE}")
        .isEmpty()
    )
    assert (
        members.select("node").distinct().count() == 30_000 and probes.count() <= 90_000
    )


def test_shared_tags_are_deduplicated_per_item(spark):
    tag_rows = [
        ("1", b"sky"),
        ("1", b"sky"),
        ("1", b"sea"),
        ("1", b""),
        ("2", b"sky"),
        ("2", b"Sea"),
    ]
    pairs = [("1", "2"), ("2", "1"), ("2", "1"), ("1", "1"), ("1", "3"), ("3", "3")]
    counts = count_shared_tags(
        spark.createDataFrame(pairs, "item_id string, other_item string"),
        spark.createDataFrame(tag_rows, "item_id string, tag binary"),
    )
    expected = [(*pair, n) for pair, n in zip(pairs, [1, 1, 1, 3, 0, 0])]
    assert rows_of(counts, "item_id", "other_item", "n_shared_tags") == sorted(expected)


def test_wide_beam_does_not_replicate_vectors_per_cell(
    spark, monkeypatch, watch_writes
):
    monkeypatch.setattr(neighbours, "CELL_SIZE", 100)
    written_counts = watch_writes(
        lambda df: [df.count()] if "weights" in df.columns else []
    )
    rng = np.random.default_rng(2)
    matrix = rng.random((1_200, 200)) * (rng.random((1_200, 200)) < 0.04)
    points = make_points_df(spark, matrix).selectExpr(
        "node",
        "filter(dims, (dim, i) -> weights[i] > 0) AS dims",
        "filter(weights, weight -> weight > 0) AS weights",
    )
    result = neighbours.nearest_neighbours(points, k=5, beam=200)
    assert max(written_counts) == len(matrix) and true_recall(result, matrix, 5) == 1

    index = neighbours._build_index(points, len(matrix), on_sphere=False)
    assert len(index.sizes) > 30
    assert neighbours._partition_by_shard(index, beam=200, k=5).count() <= 4 * len(
        matrix
    )


def test_full_search_runs_once_when_beam_widens(spark, monkeypatch, watch_writes):
    monkeypatch.setattr(neighbours, "CELL_SIZE", 150)
    searches = watch_writes(lambda df: [1] if "neighbour" in df.columns else [])
    matrix = np.random.default_rng(3).normal(size=(1_500, 16)).astype(np.float32)
    result = neighbours.nearest_neighbours(make_points_df(spark, matrix), k=5, beam=2)
    assert result.beam >= 8 and len(searches) == 1
    assert true_recall(result, matrix.astype(float), 5) >= 0.93


def test_oversized_cell_is_split_across_shards_without_losing_recall(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "WEIGHTS_PER_SHARD", 500)
    # This far from the origin, single precision cannot distinguish these points.
    matrix = 1_000 + np.random.default_rng(4).normal(size=(400, 4)) / 10
    result = neighbours.nearest_neighbours(make_points_df(spark, matrix), k=5)
    assert true_recall(result, matrix, 5) == 1


def test_query_fan_out_is_bounded_with_many_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_SIZE", 20)
    monkeypatch.setattr(neighbours, "WEIGHTS_PER_SHARD", 400)
    matrix = np.random.default_rng(5).normal(size=(1_000, 7))
    points = make_points_df(spark, matrix)
    index = neighbours._build_index(points, len(matrix), on_sphere=False)
    queries = neighbours._partition_by_shard(index, beam=48, k=5).where(
        "cells IS NOT NULL"
    )
    assert queries.count() <= 8 * len(matrix)
    assert (
        true_recall(neighbours.nearest_neighbours(points, k=5, beam=48), matrix, 5)
        >= 0.95
    )


def test_query_fan_out_increases_to_meet_target_recall(
    spark, monkeypatch, watch_writes
):
    monkeypatch.setattr(neighbours, "CELL_SIZE", 20)
    monkeypatch.setattr(neighbours, "WEIGHTS_PER_SHARD", 700)
    searches = watch_writes(lambda df: [1] if "neighbour" in df.columns else [])
    matrix = np.random.default_rng(6).normal(size=(250, 40))
    result = neighbours.nearest_neighbours(
        make_points_df(spark, matrix), k=5, min_recall=1
    )
    assert true_recall(result, matrix, 5) == 1 and len(searches) == 1


def test_nearby_cells_share_a_shard():
    rng = np.random.default_rng(7)
    groups = rng.permutation(np.arange(5).repeat(6))
    centroids = 100 * groups[:, None] + rng.normal(size=(30, 3))
    order = neighbours._order_cells_by_locality(centroids, np.ones(30, int), n_shards=5)
    assert sorted(order) == [*range(30)]
    assert sorted(groups[order].reshape(5, 6).tolist()) == [
        [group] * 6 for group in range(5)
    ]


def test_image_features_are_shuffled_without_dims_column(spark, shuffled_types):
    rows = [("a", [3.0, 4.0]), ("b", [3.0]), ("c", []), ("d", [3.0, 4.0, 1.0])]
    features = spark.createDataFrame(rows, "path string, features array<float>")
    actual = rows_of(similarity.similar_pictures(features, k=1).pairs)
    assert actual == [
        ("a", 1, "d", 1),
        ("b", 1, "c", 3),
        ("c", 1, "b", 3),
        ("d", 1, "a", 1),
    ]
    assert "weights:array<float>" in {
        column.replace(">>", ">") for column in shuffled_types
    }
    assert not any(column.startswith("dims:") for column in shuffled_types)


def test_shared_tags_are_counted_without_shuffling_tag_column(
    spark, no_broadcasts, shuffled_types
):
    rng = np.random.default_rng(8)
    # These tags are synthetic, and most are not valid UTF-8.
    tags = {
        str(item): [tag.to_bytes(2) for tag in rng.integers(1_000, size=n).tolist()]
        for item, n in enumerate([0, 1, 40, 200, 300, 700, 2_000])
    }
    tag_rows = [(item, tag) for item in tags for tag in tags[item]] + [(None, b"sky")]
    pairs = [(item, other) for item in [*tags, None] for other in [*tags, None]]
    pairs += [(f"untagged {i}", "2") for i in range(600)]
    counts = count_shared_tags(
        spark.createDataFrame(pairs, "item_id string, other_item string"),
        spark.createDataFrame(tag_rows, "item_id string, tag binary"),
    ).collect()
    expected = {(a, b): len({*tags.get(a, ())} & {*tags.get(b, ())}) for a, b in pairs}
    assert len(counts) == len(pairs) and {row[:2]: row[2] for row in counts} == expected
    assert not any(column.startswith("tag:") for column in shuffled_types)
