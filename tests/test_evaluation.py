"""Test ROC and PR AUC against hand-computed values and Spark's evaluator."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from taglens.operators import evaluation
from taglens.plans.evaluation import holdout_areas
from taglens.sources.tables import read_table


def test_auc_matches_hand_computed_values(spark):
    pairs = [(1, 1)] * 6 + [(1, 0)] + [(0, 1)] * 6 + [(0, 0)] * 8
    row = holdout_areas(spark, pairs).first()
    assert (row.tp, row.fp, row.fn, row.tn) == (6, 1, 6, 8)
    assert (row.area_under_pr, row.area_under_roc) == pytest.approx((11 / 14, 25 / 36))


@pytest.mark.parametrize(
    ("areas", "column"),
    [
        (evaluation.vote_areas, "prediction"),
        (evaluation.probability_areas, "probability"),
    ],
)
def test_auc_matches_spark_evaluator(spark, odd_dir, areas, column):
    scored_df = read_table(spark, odd_dir, "scored_labels")
    actual = areas(scored_df).filter("class_id = 330").first()
    valid_df = scored_df.filter("class_id = 330").dropna(subset=[column, "label"])
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=column, numBins=0)
    assert actual.area_under_roc == pytest.approx(evaluator.evaluate(valid_df))
    evaluator.setMetricName("areaUnderPR")
    assert actual.area_under_pr == pytest.approx(evaluator.evaluate(valid_df))


def test_bootstrap_intervals_are_independent_of_row_order(spark, odd_dir):
    scored_df = read_table(spark, odd_dir, "scored_labels")
    first_df, second_df = (
        evaluation.bootstrap_auc_intervals(df)
        for df in (scored_df, scored_df.repartition(5))
    )
    assert sorted(first_df.collect()) == sorted(second_df.collect())
