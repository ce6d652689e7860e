"""Test code paths for large or skewed inputs by lowering size thresholds on small datasets."""

import hashlib
import itertools
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from taglens.models.forest import training
from taglens.operators import (
    archive,
    graph,
    neighbours,
    ranking,
    similarity,
    suggestions,
    uploads,
)
from taglens.operators.components import connected_components
from taglens.operators.salting import HotKeys
from taglens.operators.vocabulary import KEY_BYTES, with_tag_ids
from taglens.session import PortableBroadcast
from taglens.sources import file_sets, scratch
from taglens.sources.tables import read_table
from tests import guarantees
from tests.comparing import assert_same_rows, run_sql
from tests.helpers import JOBS, get_final_plan, get_initial_plan, rows_of, read_job_sql

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def many_partitions(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def nothing_is_small(monkeypatch, many_partitions, no_broadcasts):
    monkeypatch.setattr(archive, "TAGS_PER_SLICE", 3)
    monkeypatch.setattr(graph, "EDGES_PER_SLICE", 2)
    monkeypatch.setattr(similarity, "PROFILES_PER_TILE", 2)


@pytest.mark.parametrize(
    "name",
    [
        "all_pairs_by_tag",
        "class_score_profile",
        "encode_tags",
        "name_predictions",
        "roc_pr_curves",
        "similar_classes",
        "spread_class_scores",
        "suggest_tags",
        "tag_class_components",
        "tag_class_lift",
        "tag_counts",
    ],
)
def test_results_match_sql_above_size_thresholds(
    spark, odd_dir, nothing_is_small, name
):
    assert_same_rows(JOBS[name](spark, odd_dir), run_sql(odd_dir, read_job_sql(name)))


@pytest.mark.parametrize(
    "name",
    [
        "classify_tagged_photos",
        "tags_by_class",
        "classes_by_tag",
        "classes_to_train",
        "class_forest_report",
        "photo_index",
        "full_study_run",
    ],
)
def test_file_contents_are_not_shuffled(
    spark, odd_dir, no_broadcasts, shuffled_types, name
):
    JOBS[name](spark, odd_dir)
    assert "item_id:string" in "".join(shuffled_types)
    assert not [column for column in shuffled_types if column.startswith("content:")]


def test_photo_index_matches_sql_with_chunked_broadcasts(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(file_sets, "MAX_SENT_BYTES", 1_500)
    row_counts, original_broadcast = [], F.broadcast

    def count_and_broadcast(df):
        row_counts.extend([df.count()] if "bucket" in df.columns else [])
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", count_and_broadcast)
    expected = run_sql(odd_dir, read_job_sql("photo_index"))
    assert_same_rows(JOBS["photo_index"](spark, odd_dir), expected)
    assert (
        sum(row_counts) == expected.num_rows and max(row_counts) < expected.num_rows / 2
    )


@pytest.mark.parametrize("name", ["sparse_observations", "dense_observations"])
def test_vectors_are_built_without_python_udfs(spark, odd_dir, watch_writes, name):
    plans = watch_writes(lambda df: [get_initial_plan(df)])
    all_plans = get_initial_plan(JOBS[name](spark, odd_dir)) + "".join(plans)
    assert "SparseFeatures" in all_plans
    assert "Arrow" not in all_plans and "Python" not in all_plans


def test_suggest_tags_ranks_oversized_matrix_in_blocks(spark, data_root, monkeypatch):
    monkeypatch.setattr(suggestions, "MAX_MATRIX_CELLS", 100_000)
    data_dir = str(data_root / "sf0.001")
    suggestions_df = JOBS["suggest_tags"](spark, data_dir)
    assert "Union" in get_initial_plan(suggestions_df)
    assert_same_rows(suggestions_df, run_sql(data_dir, read_job_sql("suggest_tags")))


def test_approx_similar_tags_maintains_recall_with_subdivided_cells(
    spark, data_root, monkeypatch
):
    monkeypatch.setattr(neighbours, "CELL_SIZE", 96)
    data_dir = str(data_root / "sf0.1")
    result_pdf = JOBS["approx_similar_tags"](spark, data_dir).toArrow().to_pandas()
    guarantees.approx_similar_tags(result_pdf, data_dir)


def test_large_join_side_is_computed_once(spark):
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    df = scratch.broadcast_if_small(
        spark.range(200_000).mapInArrow(count_rows, "id long")
    )
    assert df.count() == n_computed.value == 200_000


def test_portable_broadcast_supports_classes_executors_cannot_import(spark):
    class Unimportable:
        n_rows = 2

    broadcast = PortableBroadcast(spark, Unimportable())

    def truncate_batches(batches):
        return (batch[: broadcast.value.n_rows] for batch in batches)

    assert spark.range(0, 9, 1, 1).mapInArrow(truncate_batches, "id long").count() == 2


@pytest.mark.parametrize("kind", ["string", "binary"])
def test_bounded_join_keys_distinguish_long_tags(spark, kind):
    long_tag = "x" * 100_000
    known = ["", "x" * (KEY_BYTES - 1), "x" * KEY_BYTES, long_tag, long_tag + "a"]
    unknown = [
        None,
        "x" * (KEY_BYTES + 1),
        long_tag + "b",
        hashlib.sha256(long_tag.encode()).hexdigest(),
    ]

    def index_tags(tags, index_col):
        df = spark.createDataFrame(enumerate(tags), f"{index_col} int, tag string")
        return df.withColumn("tag", col("tag").cast(kind))

    joined_df = with_tag_ids(
        index_tags(known + unknown, "pos"), index_tags(known, "tag_id"), "left"
    )
    assert [row[1] for row in rows_of(joined_df, "pos", "tag_id")] == [
        *range(5),
        *[None] * 4,
    ]


def test_collect_if_small_respects_byte_limit(spark, monkeypatch):
    df = spark.range(3).selectExpr("array(struct(repeat('x', 500))) AS nested")
    assert scratch.collect_if_small(df, max_bytes=2_000).num_rows == 3
    monkeypatch.setattr(type(df), "toArrow", None)
    assert scratch.collect_if_small(df, max_bytes=1_000) is None


def test_paginate_handles_hot_key_with_ties(spark, many_partitions):
    df = spark.range(0, 900, 1, 6).selectExpr(
        "if(id % 3 = 0, id % 7, -1) AS key", "if(id % 2 = 0, 5, id % 11) AS value"
    )
    pages_df = ranking.paginate(df, "key", ["value"], page_size=40)
    expected = []
    for key, group in itertools.groupby(rows_of(df), lambda row: row[0]):
        values = [value for _, value in group]
        chunks = itertools.batched(values, 40)
        expected += [
            (key, page, len(values), list(items)) for page, items in enumerate(chunks)
        ]
    assert rows_of(pages_df, "key", "page", "group_size", "items.value") == expected


def test_cluster_by_spreads_single_key_across_partitions(spark, many_partitions):
    df = spark.range(0, 8000, 1, 16).selectExpr("0 AS key")
    partition_sizes_df = (
        ranking.cluster_by(df, "key").groupBy(spark_partition_id()).count()
    )
    assert max(row["count"] for row in partition_sizes_df.collect()) <= 2000


def test_only_hot_keys_are_salted(spark):
    df = spark.range(900).selectExpr("id", "if(id < 300, 0, id) AS key")
    hot_keys = HotKeys(df, "key", rows_per_slice=50)
    counts_df = hot_keys.salt(df, "id").groupBy("key", "salt").count()
    assert (
        counts_df.where("key = 0").count() == 7
        and counts_df.where("count > 75").isEmpty()
    )
    assert hot_keys.replicate(df.select("key").distinct()).count() == 600 + 7


def test_connected_components_resolves_long_chains_and_keeps_only_last_checkpoint(
    spark,
):
    scratch_dir = Path(scratch.new_scratch_path(spark)).parent
    paths_before = set(scratch_dir.iterdir())
    nodes = random.Random(3).sample(range(500), 60)
    chains = [nodes[:40], nodes[40:58], nodes[58:]]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in itertools.pairwise(chain)
    ]
    expected = sorted(
        (node, min(chain)) for chain in chains for node in chain if node > min(chain)
    )
    components_df = connected_components(
        spark.createDataFrame(edges, "high long, low long")
    )
    assert rows_of(components_df) == expected
    assert len(set(scratch_dir.iterdir()) - paths_before) == 1


@pytest.mark.parametrize("join", [uploads.join_images_tags, uploads.tagged_images])
def test_hot_item_id_triggers_skew_join(spark, configure, join):
    configure(BROADCAST_THRESHOLD_KEY, "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    images_df = spark.range(0, 4000, 1, 8).selectExpr(
        "string(id) AS path",
        "if(id % 2 = 0, 0, id) AS item_id",
        "sha(string(id)) AS content",
    )
    tags_df = spark.range(4000).selectExpr(
        "id AS tag_path", "id AS item_id", "array(1) AS tag_ids"
    )
    assert "skew=true" in get_final_plan(join(images_df, scratch.materialize(tags_df)))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir):
    plan = get_final_plan(
        archive.classes_above_threshold(read_table(spark, odd_dir, "photo_scores"), 0.2)
    )
    assert "GreaterThan(score,0.2)" in plan and "scored_at" not in plan


def test_top_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(9000).selectExpr("id % 3 AS key", "id")
    plan = get_final_plan(ranking.top_per_group(df, ["key"], ["id"], 1000))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_training_recovers_from_lost_cache_and_shuffle_outputs(
    spark, odd_dir, monkeypatch
):
    expected = rows_of(JOBS["train_forest"](spark, odd_dir))
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_plan_level = training.plan_level

    def plan_level_after_block_loss(*args):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        cached_rdd_ids = list(spark._jsc.getPersistentRDDs())
        assert cached_rdd_ids
        for rdd_id in cached_rdd_ids:
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return original_plan_level(*args)

    monkeypatch.setattr(training, "plan_level", plan_level_after_block_loss)
    assert rows_of(JOBS["train_forest"](spark, odd_dir)) == expected
