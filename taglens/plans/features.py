"""Jobs that build and profile training features from the archive's observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, unwrap_udt

from taglens.defaults import (
    MIN_SUPPORT,
    PAGE_SIZE,
    SEED,
    TARGETS,
    TRAIN_FRACTION,
    VOCAB_SIZE,
)
from taglens.operators import feature_checks, features
from taglens.operators.archive import load_or_build_vocabulary
from taglens.operators.ranking import paginate
from taglens.sources.scratch import materialize
from taglens.sources.store import Store
from taglens.sources.tables import read_archive, read_table


def _load_observations(
    spark: SparkSession, data_dir: str, vocab_size: int, vocab_path: str | None
) -> DataFrame:
    tags, scores = read_archive(spark, data_dir)
    return features.observations(
        tags, scores, load_or_build_vocabulary(tags, vocab_size, vocab_path)
    )


def _load_photos_and_vocabulary(
    spark: SparkSession, data_dir: str, vocab_size: int, vocab_path: str | None
) -> tuple[DataFrame, DataFrame]:
    tags, scores = read_archive(spark, data_dir)
    vocabulary = materialize(
        load_or_build_vocabulary(tags, vocab_size, vocab_path).drop("n")
    )
    return features.observations_by_photo(tags, scores, vocabulary), vocabulary


def sparse_observations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    vocab_size: int = VOCAB_SIZE,
    vocab_path: str | None = None,
) -> DataFrame:
    """Write one sparse `pyspark.ml` vector per photo and predicted class, and return its fields.

    `width` is the vector size, `indices` holds the photo's tag IDs, and every element of
    `feature_values` is the class score.
    """
    observations = _load_observations(spark, data_dir, vocab_size, vocab_path)
    vectors = features.with_sparse_features(observations, vocab_size)
    stored = Store(spark, out_dir).write(
        "observations", vectors.drop("tag_ids", "score")
    )
    return stored.withColumn("vector", unwrap_udt("features")).selectExpr(
        "photo_id",
        "class_id",
        "vector.size AS width",
        "vector.indices",
        "vector.values AS feature_values",
    )


def dense_observations(
    spark: SparkSession,
    data_dir: str,
    vocab_size: int = VOCAB_SIZE,
    vocab_path: str | None = None,
) -> DataFrame:
    """Build fixed-width feature arrays from full score vectors, for models that need dense input.

    One row per tagged photo and each of its top classes. `features` holds the class score at the
    photo's tag IDs and 0 elsewhere.
    """
    tags = read_table(spark, data_dir, "photo_tags")
    score_vectors = read_table(spark, data_dir, "score_vectors")
    vocabulary = load_or_build_vocabulary(tags, vocab_size, vocab_path)
    df = features.observations_from_vectors(tags, score_vectors, vocabulary)
    return features.with_dense_features(df, vocab_size).select(
        "photo_id", "class_id", "features"
    )


def vectors_by_class(
    spark: SparkSession,
    data_dir: str,
    vocab_size: int = VOCAB_SIZE,
    page_size: int = PAGE_SIZE,
    vocab_path: str | None = None,
) -> DataFrame:
    """Group sparse vectors by class and paginate them in ascending photo ID order.

    One row per class and `page`, with parallel arrays `photo_ids`, `indices` and `scores`.
    `n_vectors` is the class's total across all pages.
    """
    df = _load_observations(spark, data_dir, vocab_size, vocab_path)
    return paginate(
        df, "class_id", ["photo_id"], page_size, ["tag_ids", "score"]
    ).selectExpr(
        "class_id",
        "page",
        "group_size AS n_vectors",
        "items.photo_id AS photo_ids",
        "items.tag_ids AS indices",
        "items.score AS scores",
    )


def labeled_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    targets: Sequence[int] = TARGETS,
    vocab_size: int = VOCAB_SIZE,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
    vocab_path: str | None = None,
) -> DataFrame:
    """Write labelled train and test sets with features, partitioned by target and split.

    One row per `target` and observation, with its `label` and `is_train` flag. Each target is
    split independently, using the same split as the random forest models.
    """
    observations = _load_observations(spark, data_dir, vocab_size, vocab_path)
    keyed = features.with_split_key(observations, "photo_id", "class_id", seed=seed)
    vectors = features.with_sparse_features(keyed, vocab_size).drop("tag_ids", "score")
    splits = features.split_per_target(vectors, targets, train_fraction)
    stored = _write_splits(Store(spark, out_dir), "labeled", splits, "target")
    return stored.select("target", "photo_id", "class_id", "label", "is_train")


def photo_level_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    vocab_size: int = VOCAB_SIZE,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
    vocab_path: str | None = None,
) -> DataFrame:
    """Write train and test sets with features, split by photo so that no photo appears in both.

    One row per observation, with its `score` and its photo's `is_train` flag.
    """
    observations = _load_observations(spark, data_dir, vocab_size, vocab_path)
    observations = features.with_split_key(observations, "photo_id", seed=seed)
    vectors = features.with_sparse_features(observations, vocab_size).drop("tag_ids")
    splits = features.train_test_split(vectors, train_fraction)
    stored = _write_splits(Store(spark, out_dir), "by_photo", splits)
    return stored.select("photo_id", "class_id", "score", "is_train")


def _write_splits(
    store: Store, name: str, df: DataFrame, *partition_cols: str
) -> DataFrame:
    """Write `df` to side=train and side=test partitions, and restore `is_train` on read."""
    output_df = df.withColumn("side", expr("if(is_train, 'train', 'test')")).drop(
        "is_train"
    )
    stored = store.write(name, output_df, partition_by=(*partition_cols, "side"))
    return stored.withColumn("is_train", expr("side = 'train'"))


def target_label_balance(
    spark: SparkSession,
    data_dir: str,
    vocab_size: int = VOCAB_SIZE,
    min_support: int = MIN_SUPPORT,
    vocab_path: str | None = None,
) -> DataFrame:
    """Measure the label imbalance of each frequent class as a one-vs-rest target.

    One row per class, with counts of positives, negatives, and negatives that share a photo with a
    positive and therefore have identical tags.
    """
    tags, scores = read_archive(spark, data_dir)
    vocabulary = load_or_build_vocabulary(tags, vocab_size, vocab_path)
    photos = features.observations_by_photo(tags, scores, vocabulary)
    return feature_checks.label_balance(photos, min_support)


def feature_statistics(
    spark: SparkSession,
    data_dir: str,
    vocab_size: int = VOCAB_SIZE,
    vocab_path: str | None = None,
) -> DataFrame:
    """Summarise each tag feature over all observations to detect all-zero or constant features.

    One row per vocabulary tag, with `n_nonzero`, `mean`, `variance` and `max_value`.
    """
    photos, vocabulary = _load_photos_and_vocabulary(
        spark, data_dir, vocab_size, vocab_path
    )
    return feature_checks.feature_statistics(photos, vocabulary)


def target_tag_chi_square(
    spark: SparkSession,
    data_dir: str,
    targets: Sequence[int] = TARGETS,
    vocab_size: int = VOCAB_SIZE,
    vocab_path: str | None = None,
) -> DataFrame:
    """Run a chi-square test of each vocabulary tag against each target, for feature selection.

    One row per `target` and tag, with the contingency table of label by tag presence and the
    `chi_square` statistic, which is null if any marginal total is zero.
    """
    photos, vocabulary = _load_photos_and_vocabulary(
        spark, data_dir, vocab_size, vocab_path
    )
    return feature_checks.chi_square(photos, vocabulary, targets)
