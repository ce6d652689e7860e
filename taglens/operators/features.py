"""Build the training observations for the per-class models.

Each prediction for a photo with a vocabulary tag is one observation. Its feature vector holds the
prediction's score at the photo's tag indices and 0 elsewhere, so `tag_ids` and `score` fully
describe it. Observations stay in this compact form until an estimator needs a vector.
"""

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from taglens import jvm
from taglens.defaults import SEED, TOP_K, TRAIN_FRACTION
from taglens.functions.draws import Holdout, ticket
from taglens.operators.archive import predictions_by_photo, tag_sets
from taglens.operators.classification import top_k_from_vector


def observations_by_photo(
    tags: DataFrame, scores: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return one (photo_id, tag_ids, top) row per photo, holding all of its observations."""
    return tag_sets(tags, vocabulary).join(predictions_by_photo(scores), "photo_id")


def observations(
    tags: DataFrame, scores: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Build (photo_id, tag_ids, score, class_id) observations from stored predictions."""
    return observations_by_photo(tags, scores, vocabulary).select(
        "photo_id", "tag_ids", inline("top")
    )


def observations_from_vectors(
    tags: DataFrame, vectors: DataFrame, vocabulary: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Build observations from full score vectors, selecting the top `k` before the shuffle."""
    top_predictions = vectors.select("photo_id", inline(top_k_from_vector("scores", k)))
    return tag_sets(tags, vocabulary).join(top_predictions, "photo_id")


def with_sparse_features(
    df: DataFrame, n_features: int, value: Column | str = "score"
) -> DataFrame:
    """Add `features`, a `pyspark.ml` sparse vector with `value` at each of the ascending `tag_ids`.

    Spark has no built-in function for sparse vectors, so a Java UDF builds them in the same stage.
    """
    vector = jvm.call_java_udf(
        "SparseFeatures", VectorUDT(), lit(n_features), "tag_ids", value
    )
    return df.withColumn("features", vector)


def with_dense_features(df: DataFrame, n_features: int) -> DataFrame:
    """Add `features` as a dense array of `n_features` doubles."""
    return with_sparse_features(df, n_features).withColumn(
        "features", vector_to_array("features")
    )


def label_one_vs_rest(target: Column | int) -> Column:
    """Return 1 if `class_id` is the target, 0 for any other class, and null if it is null."""
    return (col("class_id") == target).cast("double")


def with_split_key(df: DataFrame, *keys: str, seed: int = SEED) -> DataFrame:
    """Add `ticket`, the hash used for splitting. Rows with equal keys always share a split."""
    return df.withColumn("ticket", ticket(*keys, seed=seed))


def train_test_split(
    df: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Replace the `ticket` split key with an `is_train` flag."""
    return df.withColumn("is_train", ~Holdout.random(train_fraction).is_test()).drop(
        "ticket"
    )


def split_per_target(
    df: DataFrame, targets: Sequence[int], train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Replicate each row per `target`, adding its `label` and an independent `is_train` flag."""
    target_splits = (
        struct(
            lit(target).cast("bigint").alias("target"),
            label_one_vs_rest(target).alias("label"),
            (~Holdout.random(train_fraction, target).is_test()).alias("is_train"),
        )
        for target in targets
    )
    return df.select("*", inline(array(*target_splits))).drop("ticket")
