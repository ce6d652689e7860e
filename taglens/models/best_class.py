"""Multiclass classifier that predicts a photo's best class from its tags alone."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from taglens.defaults import TRAIN_FRACTION
from taglens.functions.batches import list_lengths, slices, sparse_product
from taglens.operators.features import (
    train_test_split,
    with_sparse_features,
    with_split_key,
)
from taglens.sources.scratch import materialize

PHOTOS_PER_BATCH = 1024
GRID = 2**24


def _add_predictions(
    photos: DataFrame, model: NaiveBayesModel, classes: np.ndarray
) -> DataFrame:
    """Add `predicted_class` using matrix products, which are faster than row-wise `transform`."""
    # Fixed-point weights make all sums exact, so equal tag sets get equal predictions in any batch.
    tag_weights = np.ascontiguousarray(np.rint(model.theta.toArray().T * GRID) / GRID)
    priors = model.pi.toArray()

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, PHOTOS_PER_BATCH):
            lengths = list_lengths(batch["tag_ids"])
            tags = batch["tag_ids"].flatten().to_numpy()
            scores = sparse_product(lengths, tags, np.ones(len(tags)), tag_weights)
            scores += priors
            yield batch.append_column(
                "predicted_class", pa.array(classes[scores.argmax(axis=1)])
            )

    return photos.mapInArrow(
        predict_batches, f"{photos.schema.toDDL()}, predicted_class bigint"
    )


def predict_best_class(
    labelled: DataFrame,
    n_features: int,
    train_fraction: float = TRAIN_FRACTION,
    smoothing: float = 0.03,
) -> DataFrame:
    """Return (photo_id, best_class, is_test, predicted_class) for the rows of `labelled_tag_sets`.

    Naive Bayes fits any number of classes in a single pass. Most classes have few photos relative
    to the thousand tag features, so the usual smoothing of 1 would dominate the observed counts.
    """
    photos = materialize(
        train_test_split(with_split_key(labelled, "photo_id"), train_fraction)
    )
    train = photos.filter("is_train").select("class_id", "tag_ids")
    indexer = StringIndexer(inputCol="class_id", outputCol="label").fit(train)
    classes = np.array(indexer.labelsArray[0], np.int64)
    if len(classes):
        examples = indexer.transform(with_sparse_features(train, n_features, lit(1.0)))
        predictions = _add_predictions(
            photos, NaiveBayes(smoothing=smoothing).fit(examples), classes
        )
    else:
        predictions = photos.selectExpr("*", "bigint(NULL) AS predicted_class")
    return predictions.selectExpr(
        "photo_id",
        "class_id AS best_class",
        "NOT is_train AS is_test",
        "predicted_class",
    )
