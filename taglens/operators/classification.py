"""Running an image model over a table of images, and keeping each one's best classes.

The best classes of a row are its column `top`: (score, class_id) structs by falling score, with
ties going to the higher class. Scores are not rescaled after the cut.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from taglens.defaults import MIN_SUPPORT, TOP_K
from taglens.functions.batches import slices, to_lists, top_k_columns
from taglens.functions.files import image_validation_error

TOP_TYPE = "array<struct<score: double, class_id: bigint>>"

COMPARISON = {
    "old_class": "long",
    "old_score": "double",
    "new_class": "long",
    "new_score": "double",
    "shift": "double",
}

Scorer = Callable[[pa.Array], np.ndarray]

# Replaces the named column of bytes by what a model takes, and by null if the image is undecodable.
# Earlier parts of a large image may come before its row, in rows that hold nothing else.
Decoder = Callable[[DataFrame, str], DataFrame]

# From which images of a batch were read, and each model's outputs for those, to new columns.
Summariser = Callable[..., dict[str, pa.Array | np.ndarray]]


class Classifier(Protocol):
    """An image model that can be pickled and sent to the executors.

    It is given the files' bytes or, if it has a `decoding`, what that makes of them.
    """

    # How many images to score at a time.
    batch_size: int

    def load(self) -> Scorer:
        """Called once per task. The result gives a row of scores for each image it completes."""

    def class_ids(self, columns: np.ndarray) -> np.ndarray:
        """The classes that columns of the score array stand for. They rise with the column."""

    def fingerprint(self) -> str:
        """Text that changes whenever the model does."""


def _top_k_classes(
    classifier: Classifier, scores: np.ndarray, k: int
) -> pa.StructArray:
    columns = scores.shape[1] - 1 - top_k_columns(scores[:, ::-1], k)
    best_scores = np.take_along_axis(scores, columns, axis=1).astype(np.float64)
    class_ids = classifier.class_ids(columns).astype(np.int64)
    return pa.StructArray.from_arrays(
        [best_scores.ravel(), class_ids.ravel()], ["score", "class_id"]
    )


def _run_models(
    images: DataFrame, models: Sequence[Classifier], summarise: Summariser, schema: str
) -> DataFrame:
    """Replace `content` by a summary of the models' outputs, and by an unreadable one's `problem`.

    Checking, decoding and scoring form one stage, so neither bytes nor pixels are shuffled, and
    only the summary travels back. A model is loaded once per task. Models that decode alike share
    that work. A row without content is not scored and has no problem.
    """
    decodings = [getattr(model, "decoding", None) for model in models]
    inputs = [f"input_{decodings.index(decoding)}" for decoding in decodings]
    rows = images.withColumn("problem", image_validation_error("content"))
    rows = rows.withColumn("is_sound", expr("content IS NOT NULL AND problem IS NULL"))
    kept = rows.drop("content").schema.toNullable()
    rows = rows.withColumns(dict.fromkeys(inputs, expr("if(is_sound, content, NULL)")))
    rows = rows.drop("content")
    for name, decoding in dict(zip(inputs, decodings)).items():
        rows = decoding(rows, name) if decoding else rows

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorers = [model.load() for model in models]
        for batch in slices(batches, min(model.batch_size for model in models)):
            is_image = np.asarray(batch["is_sound"].is_valid())
            is_given = [np.asarray(batch[name].is_valid())[is_image] for name in inputs]
            is_read = np.logical_and.reduce(is_given)
            outputs = []
            for scorer, name, given in zip(scorers, inputs, is_given):
                parts = batch[name].drop_null()
                outputs.append(
                    (scorer(parts) if len(parts) else np.empty((0, 0)))[is_read[given]]
                )
            if is_image.any():
                columns = {name: batch[name].filter(is_image) for name in kept.names}
                yield pa.record_batch(
                    columns | {"is_read": is_read} | summarise(is_read, *outputs)
                )

    scored = rows.mapInArrow(
        score_batches, f"{kept.toDDL()}, is_read boolean, {schema}"
    )
    problem = expr("if(is_sound AND NOT is_read, 'undecodable', problem)")
    return scored.withColumn("problem", problem).drop("is_sound", "is_read")


def classify(images: DataFrame, classifier: Classifier, k: int = TOP_K) -> DataFrame:
    """Replace `content` by `top`. An unreadable image gets an empty one, and a `problem`."""

    def cut(is_read: np.ndarray, scores: np.ndarray) -> dict[str, pa.Array]:
        lengths = is_read * min(k, scores.shape[1])
        return {"top": to_lists(_top_k_classes(classifier, scores, k), lengths)}

    return _run_models(images, [classifier], cut, f"top {TOP_TYPE}")


def predict_vectors(images: DataFrame, model: Classifier, name: str) -> DataFrame:
    """Replace `content` by the model's whole output, which is empty where there is a `problem`."""

    def whole(is_read: np.ndarray, values: np.ndarray) -> dict[str, pa.Array]:
        return {
            name: to_lists(values.astype(np.float64).ravel(), is_read * values.shape[1])
        }

    return _run_models(images, [model], whole, f"{name} array<double>")


def score_vectors(images: DataFrame, classifier: Classifier) -> DataFrame:
    """The readable images, with their uncut `scores` by rising class in place of `content`."""
    return (
        predict_vectors(images, classifier, "scores")
        .filter("size(scores) > 0")
        .drop("problem")
    )


def compare_models(images: DataFrame, old: Classifier, new: Classifier) -> DataFrame:
    """Replace `content` by the `COMPARISON` of two models, or else by the image's `problem`.

    `shift` is the share of the score that moved to other classes. Both models must have the same
    classes.
    """

    def compare(is_read: np.ndarray, *scores: np.ndarray) -> dict[str, np.ndarray]:
        found = {
            name: np.ma.masked_all(len(is_read), kind)
            for name, kind in COMPARISON.items()
        }
        if is_read.any():
            for name, model, own in zip(("old", "new"), (old, new), scores):
                best = _top_k_classes(model, own, 1)
                found[f"{name}_class"][is_read] = best.field("class_id")
                found[f"{name}_score"][is_read] = best.field("score")
            found["shift"][is_read] = np.abs(scores[0] - scores[1]).sum(axis=1) / 2
        return found

    schema = ", ".join(f"{name} {kind}" for name, kind in COMPARISON.items())
    return _run_models(images, [old, new], compare, schema)


def broken_images(classified: DataFrame) -> DataFrame:
    """The rows of `classify` that belong in quarantine."""
    return classified.filter("problem IS NOT NULL").drop("top")


def top_k_from_vector(scores: str, k: int = TOP_K) -> Column:
    """`top` from a full vector of scores between 0 and 1, whose index is the class.

    Null elements are skipped. Only the elements that reach the k-th highest score become structs,
    which is several times faster than sorting a struct per class.
    """
    positive = sort_array(array_remove(scores, 0.0))
    cutoff = coalesce(try_element_at(positive, lit(-k)), lit(0.0))

    def reaching(lowest: Column) -> Column:
        def candidate(score: Column, index: Column) -> Column:
            entry = struct(score.alias("score"), index.cast("bigint").alias("class_id"))
            return when(score >= lowest, entry)

        return array_compact(transform(scores, candidate))

    # As a lambda's argument, the cutoff is worked out once per vector and not once per element.
    candidates = transform(array(cutoff), reaching)[0]
    return F.slice(sort_array(candidates, asc=False), 1, k)


def explode_predictions(rows: DataFrame, top: Column | str = "top") -> DataFrame:
    """One row per element of `top`, as `rank` (from 1), `class_id` and `score`."""
    return (
        rows.select("*", posexplode(top).alias("place", "entry"))
        .selectExpr("*", "place + 1 AS rank", "entry.class_id", "entry.score")
        .drop("top", "place", "entry")
    )


def class_support(predictions: DataFrame) -> DataFrame:
    """(class_id, n): how often each class is predicted, however low the score."""
    return predictions.groupBy("class_id").agg(count("*").alias("n"))


def frequent_classes(
    predictions: DataFrame, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """(class_id, n) of the classes predicted more than `min_support` times."""
    return class_support(predictions).filter(col("n") > min_support)
