"""Test the forest trainer's parity with Spark ML, recovery of synthetic signal and invariants."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import col, when

from taglens.functions.draws import Holdout
from taglens.models import blocks
from taglens.models.forest import bins, studies, training
from taglens.models.forest.scoring import holdout_cases, predict
from taglens.models.forest.settings import ForestSettings
from taglens.models.forest.studies import (
    fit_forests,
    init_forests_per_target,
    train_per_class,
)
from taglens.models.forest.trees import Forest, forests_to_df, load_forests
from taglens.operators.evaluation import vote_areas
from taglens.operators.features import (
    split_per_target,
    with_sparse_features,
    with_split_key,
)
from taglens.plans.forests import forest_votes, frequent_class_forests, score_archive
from taglens.sources.store import Store
from tests import guarantees
from tests.comparing import assert_same_rows
from tests.helpers import rows_of

WIDTH = 9


@pytest.fixture(scope="module")
def noisy(spark):
    """Return rows whose probability of class 1 depends on several tags and the score."""
    rng = np.random.default_rng(5)
    has_tag = rng.random((6000, WIDTH)) < np.linspace(0.5, 0.15, WIDTH)
    scores = rng.choice([0.0, 0.2, 0.5, 0.9], len(has_tag))
    logits = has_tag @ rng.normal(0, 3, WIDTH) * scores
    columns = {
        "photo_id": np.arange(len(scores)),
        "class_id": (rng.logistic(size=len(scores)) < logits).astype(int),
        "score": scores,
        "tag_ids": pa.array(map(np.flatnonzero, has_tag), pa.list_(pa.int32())),
    }
    return with_split_key(spark.createDataFrame(pa.table(columns)), "photo_id")


@pytest.fixture(scope="module")
def forests(noisy):
    return fit_forests(
        noisy, init_forests_per_target([0, 1, 77]), WIDTH, ForestSettings()
    )


def test_tree_predictions_match_spark_on_low_cardinality_scores(noisy):
    settings = ForestSettings(n_trees=1, feature_share=1, bootstrap=False)
    actual_df = predict(
        noisy, fit_forests(noisy, [Forest(1, Holdout())], WIDTH, settings), WIDTH
    )
    features_df = with_sparse_features(noisy, WIDTH)
    baseline_df = (
        DecisionTreeClassifier(labelCol="class_id", maxDepth=4)
        .fit(features_df)
        .transform(features_df)
    )
    assert rows_of(actual_df, "photo_id", "prediction") == rows_of(
        baseline_df, "photo_id", "prediction"
    )


def test_holdout_auc_is_comparable_to_spark_on_skewed_continuous_scores(spark):
    rng = np.random.default_rng(6)
    has_tag = rng.random((20_000, WIDTH)) < 0.6
    # About 90% of scores are below 1/32, so equal-width bins could not separate them.
    scores = np.minimum(rng.lognormal(-5.5, 1.5, len(has_tag)), 1)
    logits = 3 * (has_tag[:, 0] | has_tag[:, 1]) * (np.log(scores) + 5.5) - 1
    columns = {
        "photo_id": np.arange(len(scores)),
        "class_id": (rng.logistic(size=len(scores)) < logits).astype(int),
        "score": scores,
        "tag_ids": pa.array(map(np.flatnonzero, has_tag), pa.list_(pa.int32())),
    }
    df = with_split_key(spark.createDataFrame(pa.table(columns)), "photo_id")
    settings = ForestSettings(n_trees=1, feature_share=1, bootstrap=False)
    (forest,) = fit_forests(df, init_forests_per_target([1]), WIDTH, settings)
    is_test = forest.holdout.is_test()
    perturbed_df = df.withColumn("score", when(is_test, 0.9).otherwise(df.score))
    assert fit_forests(
        perturbed_df.repartition(5), init_forests_per_target([1]), WIDTH, settings
    ) == [forest]

    features_df = with_sparse_features(df, WIDTH)
    tree = DecisionTreeClassifier(labelCol="class_id", maxDepth=4).fit(
        features_df.where(~is_test)
    )
    actual_df = predict(df.where(is_test), [forest], WIDTH)
    baseline_df = tree.transform(features_df.where(is_test))
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="class_id"
    )
    for metric in ("areaUnderROC", "areaUnderPR"):
        evaluate = evaluator.setMetricName(metric).evaluate
        assert evaluate(actual_df) > evaluate(baseline_df) - 0.02
        assert evaluate(actual_df) > 0.8


@pytest.fixture(scope="module")
def ranged():
    """Return single-tag rows with per-tag score ranges. High scores for tags 0-2 are positive."""
    rng = np.random.default_rng(7)
    tags = rng.integers(0, 24, 24_000)
    quantiles = rng.random(24_000)
    columns = {
        "photo_id": np.arange(len(tags)),
        "class_id": ((tags < 3) & (quantiles > 0.55 + 0.1 * tags)).astype(int),
        "score": 0.66 ** (tags + 1 - quantiles),
        "tag_ids": pa.array(tags[:, None].tolist(), pa.list_(pa.int32())),
    }
    return pa.table(columns)


def test_bin_edges_are_per_feature_training_quantiles(spark, ranged, monkeypatch):
    monkeypatch.setattr(bins, "PARTITIONS_PER_COUNT", 2)
    monkeypatch.setattr(bins, "ENTRIES_PER_STEP", 100)
    df = with_split_key(spark.createDataFrame(ranged), "photo_id").repartition(5)
    holdouts = [Holdout.random(0.7, 1), Holdout.random(0, 1), Holdout()]
    with blocks.cached_blocks(df, 25) as blocks_df:
        edges = bins.feature_edges(blocks_df, holdouts, 25, n_bins=9)
    assert not edges[1].any() and not edges[:, 24].any() and not edges[..., 0].any()
    for index in (0, 2):
        train_df = df.where(~holdouts[index].is_test()).selectExpr(
            "tag_ids[0] AS tag", "score"
        )
        for tag, group in train_df.toPandas().groupby("tag"):
            quantiles = np.quantile(
                group.score, np.arange(1, 8) / 8, method="inverted_cdf"
            )
            assert list(edges[index, tag, 1:]) == list(bins.quantize_scores(quantiles))


def test_holdout_auc_is_comparable_to_spark_on_differently_scaled_features(
    spark, ranged
):
    df = with_split_key(spark.createDataFrame(ranged), "photo_id")
    (forest,) = fit_forests(
        df, init_forests_per_target([1]), 24, ForestSettings(feature_share=1)
    )
    is_test = forest.holdout.is_test()
    features_df = with_sparse_features(df, 24)
    params = {"numTrees": 3, "maxDepth": 4, "featureSubsetStrategy": "all", "seed": 42}
    model = RandomForestClassifier(labelCol="class_id", **params).fit(
        features_df.where(~is_test)
    )
    actual_df = predict(df.where(is_test), [forest], 24)
    baseline_df = model.transform(features_df.where(is_test))
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="class_id"
    )
    for metric in ("areaUnderROC", "areaUnderPR"):
        evaluate = evaluator.setMetricName(metric).evaluate
        assert evaluate(actual_df) > max(evaluate(baseline_df) - 0.02, 0.93)


def test_saved_forests_reproduce_votes_without_retraining(
    spark, odd_dir, tmp_path, monkeypatch
):
    votes = forest_votes(spark, odd_dir, str(tmp_path), vocab_size=30).toArrow()
    monkeypatch.setattr(studies, "train_forests", None)
    assert_same_rows(score_archive(spark, odd_dir, str(tmp_path)), votes)

    def predict_row(tree, row, node_id=1):
        node = tree[node_id]
        if node.tag_id is None:
            return node.positives > node.negatives
        exceeds_threshold = node.tag_id in row.tag_ids and row.score > node.threshold
        return predict_row(tree, row, 2 * node_id + exceeds_threshold)

    models_df = spark.read.parquet(f"{tmp_path}/models")
    trees_by_target = {
        forest.target: forest.trees for forest in load_forests(models_df)
    }
    joined_pdf = votes.to_pandas().merge(
        guarantees.query_archive(odd_dir, "FROM observations")
    )
    assert joined_pdf.votes.any()
    for row in joined_pdf.itertuples():
        assert row.votes == sum(
            predict_row(tree, row) for tree in trees_by_target[row.target]
        )


def test_training_is_independent_of_partitioning_block_size_and_pass_size(
    noisy, forests, monkeypatch
):
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 700)
    monkeypatch.setattr(training, "CELLS_PER_PASS", 4000)
    shuffled_df = noisy.repartition(3).sortWithinPartitions("score")
    assert (
        fit_forests(
            shuffled_df, init_forests_per_target([0, 1, 77]), WIDTH, ForestSettings()
        )
        == forests
    )


def test_holdout_rows_do_not_leak_into_training(noisy, forests):
    flipped_label = when(forests[1].holdout.is_test(), 1 - col("class_id")).otherwise(
        noisy.class_id
    )
    perturbed_df = noisy.withColumn("class_id", flipped_label)
    assert fit_forests(
        perturbed_df, init_forests_per_target([1]), WIDTH, ForestSettings()
    ) == [forests[1]]


def test_forest_holdouts_match_split_per_target(noisy, forests):
    actual_df = predict(noisy, forests, WIDTH).where("is_test")
    expected_df = split_per_target(noisy, [0, 1, 77]).where("NOT is_train")
    assert rows_of(actual_df, "target", "photo_id") == rows_of(
        expected_df, "target", "photo_id"
    )


def test_pruning_matches_training_a_smaller_forest(noisy, forests):
    expected = fit_forests(
        noisy, init_forests_per_target([1]), WIDTH, ForestSettings(n_trees=2, depth=2)
    )
    assert [forests[1].pruned(n_trees=2, depth=2)] == expected


def test_trees_differ_and_empty_class_has_no_trees(forests):
    first, second, third = forests[1].trees
    assert first != second != third
    assert not forests[2].trees


def test_forests_round_trip_through_storage(spark, forests, tmp_path):
    models_df = Store(spark, str(tmp_path)).write(
        "models", forests_to_df(spark, forests)
    )
    assert load_forests(models_df, [0, 1, 77]) == forests


def test_report_matches_metrics_computed_from_votes(spark, noisy, forests):
    report_df = train_per_class(noisy, [0, 1, 77], WIDTH, Store(spark))
    expected_df = vote_areas(holdout_cases(predict(noisy, forests, WIDTH)))
    assert_same_rows(
        report_df.where("class_id != 77").select(expected_df.columns), expected_df
    )
    untrained = report_df.where("class_id = 77").first()
    assert (
        untrained.n_train and untrained.tp is None and untrained.area_under_roc is None
    )


def test_learns_synthetic_signal_and_skips_completed_classes_on_restart(
    spark, monkeypatch
):
    df = spark.range(2000).selectExpr(
        "id",
        "id % 5 AS class_id",
        "0.9D AS score",
        "if(id % 5 = 0, array(0, 1), array(2, 3)) AS tag_ids",
    )
    df = with_split_key(df, "id")
    store = Store(spark)
    attempted_targets = []

    def train_failing_once_on_class_1(data, untrained, *args):
        attempted_targets.extend(forest.target for forest in untrained)
        if untrained[0].target == 1 and attempted_targets.count(1) == 1:
            raise InterruptedError
        return training.train_forests(data, untrained, *args)

    monkeypatch.setattr(studies, "train_forests", train_failing_once_on_class_1)
    with pytest.raises(InterruptedError):
        train_per_class(df, [0, 1, 2], 4, store, targets_per_batch=1)
    report_df = train_per_class(df, [0, 1, 2], 4, store)
    assert sorted(attempted_targets) == [0, 1, 1, 2] and report_df.count() == 3
    assert rows_of(
        report_df.where("class_id = 0"), "area_under_pr", "area_under_roc"
    ) == [(1, 1)]


def test_resume_rejects_observations_saved_with_different_vocabulary(
    spark, odd_dir, tmp_path
):
    kwargs = {
        "data_dir": odd_dir,
        "out_dir": str(tmp_path / "out"),
        "min_support": 10**9,
    }
    assert frequent_class_forests(spark, **kwargs).isEmpty()
    with pytest.raises(ValueError, match="other settings"):
        frequent_class_forests(spark, **kwargs, vocab_path=str(tmp_path / "vocabulary"))
