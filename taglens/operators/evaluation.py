"""Evaluation metrics for one-vs-rest models.

`cases` has the schema of the `scored_labels` table. Each row is a test case, including duplicates.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, desc, explode, expr, lit

from taglens.defaults import SEED
from taglens.functions import metrics
from taglens.operators.ranking import running_totals
from taglens.sources.scratch import broadcast_if_small

# Sentinel class_id for cases pooled across all models.
ALL_CLASSES = -1


def cases_from_pairs(
    spark: SparkSession, pairs: Iterable[tuple[float, float]], class_id: int = 0
) -> DataFrame:
    """Create a DataFrame of test cases from (prediction, label) pairs."""
    rows = [(class_id, float(prediction), float(label)) for prediction, label in pairs]
    return spark.createDataFrame(
        rows, "class_id bigint, prediction double, label double"
    )


def confusion_counts(cases: DataFrame, *keys: Column | str) -> DataFrame:
    """Count tp, fp, fn and tn grouped by `keys`, ignoring cases with a null prediction or label."""
    return (
        cases.filter("prediction IS NOT NULL AND label IS NOT NULL")
        .groupBy(*keys)
        .agg(*metrics.confusion_counts())
    )


def vote_areas(cases: DataFrame) -> DataFrame:
    """Compute each model's confusion counts, ROC AUC and PR AUC from its binary predictions."""
    return confusion_counts(cases, "class_id").withColumns(metrics.areas())


def bootstrap_auc_intervals(
    cases: DataFrame,
    n_resamples: int = 1000,
    confidence_level: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Compute a percentile bootstrap interval for the ROC AUC of each model with both labels.

    The AUC depends only on the four confusion counts, and resampling cases with replacement is
    a multinomial draw of those counts. The cases are therefore read once, with no row resampling.
    """
    quantiles = [(1 - confidence_level) / 2, (1 + confidence_level) / 2]

    def compute_interval(row: dict) -> np.ndarray:
        counts = np.array([row[name] for name in metrics.OUTCOMES])
        rng = np.random.default_rng([seed, row["class_id"]])
        tp, fp, fn, tn = rng.multinomial(
            counts.sum(), counts / counts.sum(), n_resamples
        ).T
        with np.errstate(invalid="ignore"):
            return np.nanquantile((1 + tp / (tp + fn) - fp / (fp + tn)) / 2, quantiles)

    def add_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, high = np.reshape(
                [compute_interval(row) for row in batch.to_pylist()], (-1, 2)
            ).T
            yield batch.append_column("low", pa.array(low)).append_column(
                "high", pa.array(high)
            )

    counts = confusion_counts(cases, "class_id").filter("tp + fn > 0 AND fp + tn > 0")
    return (
        counts.mapInArrow(
            add_intervals, f"{counts.schema.toDDL()}, low double, high double"
        )
        .withColumn("area_under_roc", metrics.area_under_roc())
        .selectExpr("*", "tp + fn AS n_positive", "fp + tn AS n_negative")
        .select("class_id", "n_positive", "n_negative", "area_under_roc", "low", "high")
    )


def _curve_points(cases: DataFrame) -> DataFrame:
    """Return one row per model and distinct probability, counting the cases at or above it."""
    threshold_counts = (
        cases.filter("probability IS NOT NULL AND label IS NOT NULL")
        .groupBy("class_id", "probability")
        .agg(expr("count_if(label = 1) AS hits"), expr("count_if(label = 0) AS misses"))
        .withColumn("points", lit(1))
    )
    totals = running_totals(
        threshold_counts,
        ["class_id"],
        [desc("probability")],
        ["hits", "misses", "points"],
    )
    return totals.selectExpr(
        "class_id",
        "points_so_far AS point",
        "probability AS threshold",
        "hits",
        "misses",
        "hits_so_far AS tp",
        "misses_so_far AS fp",
        "hits_total AS n_positive",
        "misses_total AS n_negative",
    )


def probability_areas(cases: DataFrame) -> DataFrame:
    """Compute exact trapezoidal ROC AUC and PR AUC, per model and pooled across all models."""
    pooled = cases.withColumn("class_id", explode(array("class_id", lit(ALL_CLASSES))))
    precision = "tp / (tp + fp)"
    previous_precision = (
        f"coalesce(try_divide(tp - hits, tp + fp - hits - misses), {precision})"
    )
    return (
        _curve_points(pooled)
        .groupBy("class_id", "n_positive", "n_negative")
        .agg(
            expr(f"sum(hits * ({previous_precision} + {precision}) / 2) AS pr"),
            expr("sum(misses * (tp - hits / 2)) AS roc"),
        )
        .selectExpr(
            "class_id",
            "n_positive",
            "n_negative",
            "if(n_negative > 0, try_divide(pr, n_positive), NULL) AS area_under_pr",
            "try_divide(roc, double(n_positive) * n_negative) AS area_under_roc",
        )
    )


def curves(cases: DataFrame) -> DataFrame:
    """Return each model's ROC and precision-recall curve points, flagging the best F1."""
    points = _curve_points(cases).selectExpr(
        "class_id",
        "point",
        "threshold",
        "tp",
        "fp",
        "tp / (tp + fp) AS precision",
        "try_divide(tp, n_positive) AS recall",
        "try_divide(fp, n_negative) AS false_positive_rate",
        "2 * tp / (tp + fp + n_positive) AS f1",
    )
    best_thresholds = points.groupBy("class_id").agg(
        expr("max(struct(f1, threshold)).threshold AS best")
    )
    return (
        points.join(broadcast_if_small(best_thresholds), "class_id")
        .withColumn("is_best", expr("threshold = best"))
        .drop("best")
    )
