"""Test hierarchical rendezvous hashing, data movement on rebalancing, and shard output."""

import math
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, xxhash64

from taglens.llm.jobs import shard_manifest
from taglens.llm.sharding import (
    Shard,
    ShardTree,
    plan_shard_moves,
    read_shards,
    write_shards,
)
from tests.helpers import get_initial_plan, rows_of
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, documents, generate_prose

UNEVEN_SHARD_TREE = ShardTree(
    [Shard(0, 0, 0, 1), Shard(0, 0, 1, 3), Shard(0, 1, 2, 2), Shard(0, 1, 9, 0.5)]
    + [Shard(4, 0, 3, 4), Shard(4, 7, 5, 1), Shard(4, 7, 6, 1), Shard(5, 0, 7, 2.5)]
)


def places(spark, n_rows, *trees):
    """Return the (region, rack, shard) placement in each tree for `n_rows` sequential keys."""
    columns = (tree.place("id") for tree in trees)
    return [
        tuple(map(tuple, row)) for row in spark.range(n_rows).select(*columns).collect()
    ]


@pytest.mark.parametrize(
    "tree",
    [UNEVEN_SHARD_TREE, UNEVEN_SHARD_TREE.drained(1, 5, 7), ShardTree.regular(14)],
)
def test_placement_matches_brute_force_rendezvous_hashing(spark, tree):
    weights = Counter()
    for shard in tree.shards:
        weights.update({shard[:depth]: shard.weight for depth in (1, 2, 3)})
    hash_columns = [
        xxhash64(xxhash64(lit(42), "id"), lit(list(path))) for path in weights
    ]
    for placement, *hashes in (
        spark.range(500).select(tree.place("id"), *hash_columns).collect()
    ):
        uniforms = (
            (((hash_value % 2**64) >> 12) + 0.5) / 2**52 for hash_value in hashes
        )
        scores = {
            path: -math.log(u) / weights[path] for path, u in zip(weights, uniforms)
        }
        score_gaps = {
            path: scores[path]
            - min(scores[other] for other in scores if other[:-1] == path[:-1])
            for path in scores
        }
        active_paths = [shard[:3] for shard in tree.shards if not shard.is_vacant]
        totals = {
            path: score_gaps[path[:1]] + score_gaps[path[:2]] + score_gaps[path]
            for path in active_paths
        }
        assert placement == min(totals, key=totals.get)


@pytest.mark.parametrize(
    "tree", [UNEVEN_SHARD_TREE, UNEVEN_SHARD_TREE.drained(1, 5), ShardTree.regular(25)]
)
def test_row_counts_are_proportional_to_active_shard_weights(spark, tree):
    counts = Counter(placement[2] for (placement,) in places(spark, 60_000, tree))
    weights = {leaf.shard: leaf.weight for leaf in tree.shards if not leaf.is_vacant}
    assert counts.keys() == weights.keys()
    for shard, weight in weights.items():
        expected = 60_000 * weight / sum(weights.values())
        assert abs(counts[shard] - expected) < 4 * math.sqrt(expected)


@pytest.mark.parametrize("n_shards", [1, 4, 6, 23, 24, 25])
def test_adding_shard_moves_rows_only_to_new_shard(spark, n_shards):
    placements = places(
        spark, 5_000, ShardTree.regular(n_shards), ShardTree.regular(n_shards + 1)
    )
    assert {new[2] for old, new in placements if old != new} == {n_shards}


def test_draining_shard_moves_only_its_rows(spark):
    docs = spark.range(3_000).selectExpr("id AS doc_id", "'é' AS text")
    moves = plan_shard_moves(docs, UNEVEN_SHARD_TREE, UNEVEN_SHARD_TREE.drained(2))
    drained_docs = docs.filter(UNEVEN_SHARD_TREE.place("doc_id").shard == 2)
    assert rows_of(moves, "doc_id", "size") == [
        (doc_id, 10) for doc_id, _ in rows_of(drained_docs)
    ]


def test_reweighting_moves_rows_only_to_upweighted_subtrees(spark):
    upweighted_path, levels = (0, 1, 2), set()
    for old, new in places(
        spark, 20_000, UNEVEN_SHARD_TREE, UNEVEN_SHARD_TREE.reweighted({2: 5})
    ):
        if old != new:
            level = next(depth for depth in (1, 2, 3) if old[:depth] != new[:depth])
            assert new[:level] == upweighted_path[:level]
            levels.add(level)
    assert levels == {1, 2, 3}


@pytest.mark.parametrize(
    "shards",
    [
        [],
        [Shard(0, 0, 0, 0)],
        [Shard(0, 0, 1), Shard(1, 0, 1)],
        [Shard(0, 0, 0, 1, True)],
    ],
)
def test_rejects_invalid_tree(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)


@pytest.mark.parametrize("n_copies", [0, 400])
def test_slots_match_file_row_order_and_duplicates_are_colocated(
    spark, tmp_path, configure, no_broadcasts, n_copies
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(n, 9) for n in range(300)),
        *["copy"] * n_copies,
    ]
    docs = documents(spark, texts).selectExpr("*", "'en' AS lang", "'clash' AS slot")
    write_shards(
        docs,
        UNEVEN_SHARD_TREE,
        str(tmp_path),
        by_text=bool(n_copies),
        carry=["lang", "slot"],
    )
    actual = collect_by_id(
        read_shards(spark, str(tmp_path)), "text", "lang", "shard", "slot"
    )
    doc_ids_by_shard = defaultdict(list)
    n_files = Counter()
    for path in sorted(tmp_path.glob("shards/*/*/*/*.parquet")):
        shard = int(path.parent.name.removeprefix("shard="))
        doc_ids_by_shard[shard] += pq.read_table(path)["doc_id"].to_pylist()
        n_files[shard] += 1
    assert len(actual) == len(texts)
    assert actual == {
        doc_id: (texts[doc_id] or "", "en", shard, slot)
        for shard, doc_ids in doc_ids_by_shard.items()
        for slot, doc_id in enumerate(doc_ids)
    }
    if n_copies:
        (hot_shard,) = {
            shard for text, _, shard, _ in actual.values() if text == "copy"
        }
        assert n_files[hot_shard] >= 4
    with pytest.raises(FileExistsError):
        write_shards(docs, UNEVEN_SHARD_TREE, str(tmp_path))


def test_empty_input_round_trips(spark, tmp_path):
    write_shards(documents(spark, []), UNEVEN_SHARD_TREE, str(tmp_path))
    assert read_shards(spark, str(tmp_path)).isEmpty()


def test_manifest_covers_every_document_without_python_udfs(
    spark, data_root, watch_writes
):
    plans = watch_writes(lambda df: [get_initial_plan(df)])
    data_dir = data_root / "sf0.01"
    result = shard_manifest(spark, str(data_dir))
    assert not [
        plan
        for plan in [*plans, get_initial_plan(result)]
        if "Python" in plan or "Arrow" in plan
    ]
    table = pq.read_table(data_dir / "documents.parquet").to_pylist()
    texts = {row["doc_id"]: (row["text"] or "").encode() for row in table}
    expected = {
        doc_id: (len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert collect_by_id(result, "size", "text_crc32") == expected
    slots = rows_of(result, "shard", "slot")
    row_counts = Counter(shard for shard, _ in slots)
    assert slots == [
        (shard, slot) for shard in range(24) for slot in range(row_counts[shard])
    ]
    assert set(rows_of(result.filter("grown_shard != shard"), "grown_shard")) == {(24,)}
