"""Confusion matrix counts and the derived AUC metrics for binary (0/1) predictions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The (prediction, label) pair for each confusion matrix cell.
OUTCOMES = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}

_HAS_BOTH_LABELS = "tp + fn > 0 AND fp + tn > 0"
_RECALL = "(tp / (tp + fn))"
_POSITIVE_RATE = "((tp + fn) / (tp + fp + fn + tn))"
_PRECISION = f"coalesce(try_divide(tp, tp + fp), {_POSITIVE_RATE})"


def confusion_counts() -> list[Column]:
    """Return the tp, fp, fn and tn aggregates over the `prediction` and `label` columns."""
    return [
        expr(f"count_if(prediction = {prediction} AND label = {label}) AS {name}")
        for name, (prediction, label) in OUTCOMES.items()
    ]


def area_under_roc() -> Column:
    """Compute ROC AUC from the confusion counts, or null unless both labels occur."""
    return expr(f"if({_HAS_BOTH_LABELS}, (1 + {_RECALL} - fp / (fp + tn)) / 2, NULL)")


def area_under_pr() -> Column:
    """Compute precision-recall AUC from the confusion counts, or null unless both labels occur.

    The curve is flat at the model's precision up to its recall, then falls linearly to the positive
    rate, as in Spark's `BinaryClassificationEvaluator`.
    """
    area = f"{_RECALL} * {_PRECISION} + (1 - {_RECALL}) * ({_PRECISION} + {_POSITIVE_RATE}) / 2"
    return expr(f"if({_HAS_BOTH_LABELS}, {area}, NULL)")


def areas() -> dict[str, Column]:
    """Return both AUC metrics keyed by column name, for use with `withColumns`."""
    return {"area_under_pr": area_under_pr(), "area_under_roc": area_under_roc()}
