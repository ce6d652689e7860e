"""Jobs that evaluate the per-class models on their stored test set predictions."""

from collections.abc import Iterable
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from taglens.defaults import SEED
from taglens.operators import evaluation
from taglens.sources.tables import read_table


def holdout_areas(
    spark: SparkSession, data_dir: str | Iterable[tuple[float, float]]
) -> DataFrame:
    """Compute each model's confusion matrix, PR AUC and ROC AUC from its binary predictions.

    One row per class. The AUCs are null unless both labels are present. `data_dir` also accepts an
    iterable of (prediction, label) pairs, which is treated as class 0.
    """
    if isinstance(data_dir, str | PathLike):
        return evaluation.vote_areas(read_table(spark, data_dir, "scored_labels"))
    return evaluation.vote_areas(evaluation.cases_from_pairs(spark, data_dir))


def holdout_area_intervals(
    spark: SparkSession, data_dir: str, n_resamples: int = 1000, seed: int = SEED
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each model's ROC AUC, for comparison with chance.

    One row per class with both labels present, with `area_under_roc` and its bounds `low` and
    `high`.
    """
    scored_labels = read_table(spark, data_dir, "scored_labels")
    return evaluation.bootstrap_auc_intervals(scored_labels, n_resamples, seed=seed)


def probability_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact PR AUC and ROC AUC from probabilities, per model and pooled as class -1.

    Every distinct probability is used as a threshold, without binning. The AUCs are null unless
    both labels are present.
    """
    return evaluation.probability_areas(read_table(spark, data_dir, "scored_labels"))


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC and PR curves and flag the threshold with the highest F1.

    One row per class and distinct probability, numbered by `point` in descending order. Counts and
    rates treat probabilities at or above `threshold` as positive predictions.
    """
    return evaluation.curves(read_table(spark, data_dir, "scored_labels"))
