"""Jobs that train random forests on the archive and run inference with saved models.

A *model directory* contains the `models` and `vocabulary` tables. `train_forest` and
`forest_votes` write one to their `out_dir`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, expr, lit

from taglens.defaults import MIN_SUPPORT, SEED, TARGETS, VOCAB_SIZE
from taglens.functions.draws import Holdout
from taglens.models.blocks import cached_blocks
from taglens.models.forest import scoring, trees
from taglens.models.forest.settings import PRESENCE_SETTINGS, ForestSettings
from taglens.models.forest.studies import (
    cross_validate,
    fit_forests,
    init_forests_per_target,
    to_presence_features,
    train_per_class,
)
from taglens.models.forest.training import train_forests
from taglens.operators import archive, features
from taglens.operators.classification import frequent_classes
from taglens.plans.study import Study
from taglens.sources.manifest import InputTracker
from taglens.sources.scratch import materialize
from taglens.sources.store import Store
from taglens.sources.tables import read_archive, read_table


def _load_observations(
    spark: SparkSession,
    data_dir: str,
    vocab_size: int,
    vocab_path: str | None,
    settings: ForestSettings,
    split_by: Sequence[str] = ("photo_id", "class_id"),
) -> DataFrame:
    tags, scores = read_archive(spark, data_dir)
    vocabulary = archive.load_or_build_vocabulary(tags, vocab_size, vocab_path)
    observations = features.observations(tags, scores, vocabulary)
    return features.with_split_key(observations, *split_by, seed=settings.seed)


def _register_run(
    store: Store, data_dir: str, vocab_path: str | None, **settings
) -> None:
    """Record the run's settings and inputs, and fail on resume if they have changed."""
    store.claim({"data_dir": data_dir, "vocab_path": vocab_path, **settings})
    inputs = InputTracker(store)
    for name in ("photo_tags", "photo_scores"):
        inputs.table(data_dir, name)
    if vocab_path:
        inputs.path("vocabulary", vocab_path)


def _prepare_training_store(
    store: Store,
    data_dir: str,
    targets: Sequence[int],
    vocab_size: int,
    vocab_path: str | None,
    settings: ForestSettings,
) -> DataFrame:
    """Write the vocabulary and trained models if missing, and return the observations."""
    spark = store.spark
    tags = read_table(store.spark, data_dir, "photo_tags")
    params = {"targets": list(targets), "vocab_size": vocab_size, "forest": settings}
    _register_run(store, data_dir, vocab_path, **params)
    store.resume(
        "vocabulary",
        lambda: archive.load_or_build_vocabulary(tags, vocab_size, vocab_path),
    )
    df = _load_observations(
        spark, data_dir, vocab_size, store.find("vocabulary"), settings
    )
    if not store.find("models"):
        df = materialize(df)
        forests = fit_forests(
            df, init_forests_per_target(targets), vocab_size, settings
        )
        store.write("models", trees.forests_to_df(spark, forests))
    return df


def _load_models(
    spark: SparkSession, models_dir: str
) -> tuple[list[trees.Forest], str, int]:
    """Return the forests, vocabulary path and vocabulary size from a model directory."""
    store = Store(spark, models_dir)
    forests = trees.load_forests(store.read("models"))
    return forests, store.find("vocabulary"), store.read("vocabulary").count()


def _predict_votes(
    df: DataFrame, forests: Sequence[trees.Forest], vocab_size: int
) -> DataFrame:
    return scoring.predict(df, forests, vocab_size).select(
        "target", "photo_id", "class_id", "label", "is_test", "votes", "prediction"
    )


def frequent_class_forests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    vocab_size: int = VOCAB_SIZE,
    min_support: int = MIN_SUPPORT,
    settings: ForestSettings = ForestSettings(),
    vocab_path: str | None = None,
) -> DataFrame:
    """Train, save and evaluate a forest for each frequent class, resuming on rerun.

    Returns one row per class with its row counts, confusion counts on its own 30% holdout set, and
    both AUC metrics.
    """
    store = Store(spark, out_dir)
    params = {"min_support": min_support, "vocab_size": vocab_size, "forest": settings}
    _register_run(store, data_dir, vocab_path, **params)
    observations = store.resume(
        "observations",
        lambda: _load_observations(spark, data_dir, vocab_size, vocab_path, settings),
    )
    targets = [
        row.class_id for row in frequent_classes(observations, min_support).collect()
    ]
    return train_per_class(observations, targets, vocab_size, store, settings)


def train_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    targets: Sequence[int] = TARGETS,
    vocab_size: int = VOCAB_SIZE,
    settings: ForestSettings = ForestSettings(),
    vocab_path: str | None = None,
) -> DataFrame:
    """Train and save a forest per target, and summarise each tree.

    Returns one row per `target` and `tree` with its depth, leaf count, positive leaf count, sample
    size and impurity decrease. A target with no positive training rows has no trees.
    """
    store = Store(spark, out_dir)
    _prepare_training_store(store, data_dir, targets, vocab_size, vocab_path, settings)
    return trees.summarise_trees(store.read("models"))


def predictions_with_labels(
    spark: SparkSession,
    data_dir: str,
    targets: Sequence[int] = TARGETS,
    vocab_size: int = VOCAB_SIZE,
    settings: ForestSettings = ForestSettings(),
    vocab_path: str | None = None,
) -> DataFrame:
    """Train a forest per target and return labelled holdout predictions for evaluation.

    The schema matches `scored_labels` without the timestamp; `class_id` is the forest's target.
    """
    df = materialize(
        _load_observations(spark, data_dir, vocab_size, vocab_path, settings)
    )
    forests = fit_forests(df, init_forests_per_target(targets), vocab_size, settings)
    return scoring.holdout_cases(scoring.predict(df, forests, vocab_size))


def forest_votes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    targets: Sequence[int] = TARGETS,
    vocab_size: int = VOCAB_SIZE,
    settings: ForestSettings = ForestSettings(),
    vocab_path: str | None = None,
) -> DataFrame:
    """Train, save and reload a forest per target, then score every observation.

    Returns one row per `target` and observation with its `label`, holdout flag, positive vote
    count and majority-vote `prediction`.
    """
    store = Store(spark, out_dir)
    df = _prepare_training_store(
        store, data_dir, targets, vocab_size, vocab_path, settings
    )
    return _predict_votes(df, trees.load_forests(store.read("models")), vocab_size)


def score_archive(
    spark: SparkSession, data_dir: str, models_dir: str, seed: int = SEED
) -> DataFrame:
    """Score an archive's observations with saved forests, without retraining.

    The output matches `forest_votes`. `is_test` identifies the holdout rows, provided `seed`
    matches the training seed.
    """
    forests, vocab_path, vocab_size = _load_models(spark, models_dir)
    df = _load_observations(
        spark, data_dir, vocab_size, vocab_path, ForestSettings(seed=seed)
    )
    return _predict_votes(df, forests, vocab_size)


def score_uploads(
    spark: SparkSession,
    data_dir: str,
    models_dir: str,
    out_dir: str | None = None,
    **options
) -> DataFrame:
    """Classify new uploads, score them with saved forests and write the votes, without retraining.

    Returns one row per `target`, photo and top-k class. Tags are encoded with the models'
    vocabulary, and corrupt images go to the `quarantine` table. `options` accepts `StudyOptions`,
    such as the `classifier` and input locations.
    """
    forests, vocab_path, vocab_size = _load_models(spark, models_dir)
    study = Study(
        spark,
        data_dir,
        out_dir,
        vocab_path=vocab_path,
        vocab_size=vocab_size,
        **options,
    )
    study.inputs.path("forests", Store(spark, models_dir).find("models"))

    def compute_votes() -> DataFrame:
        return scoring.predict(
            study.observations, forests, vocab_size, keep_features=True
        ).select(
            *("target", "image_path", "tag_path", "class_id", "score", "tag_ids"),
            *("label", "votes", "prediction"),
        )

    return study.store.resume("votes", compute_votes)


def score_with_stored_forests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    targets: Sequence[int] = TARGETS,
) -> DataFrame:
    """Train and save forests on the archive, then run `score_uploads` with the saved models."""
    store = Store(spark, out_dir)
    train_forest(spark, data_dir, store.path("models"), targets)
    return score_uploads(spark, data_dir, store.path("models"), store.path("scores"))


def forest_leaf_rules(
    spark: SparkSession,
    data_dir: str,
    targets: Sequence[int] = TARGETS,
    vocab_size: int = VOCAB_SIZE,
    settings: ForestSettings = ForestSettings(),
    vocab_path: str | None = None,
) -> DataFrame:
    """Train a forest per target and extract each leaf's decision rule and row counts.

    Returns one row per `target`, `tree` and `leaf` with the `conditions` on its decision path, its
    `vote`, and the total and positive counts over all matching observations.
    """
    df = materialize(
        _load_observations(spark, data_dir, vocab_size, vocab_path, settings)
    )
    with cached_blocks(df, vocab_size) as blocks:
        forests = train_forests(
            blocks, init_forests_per_target(targets), vocab_size, settings
        )
        return materialize(scoring.leaf_rules(blocks, forests))


def forest_tuning(
    spark: SparkSession,
    data_dir: str,
    targets: Sequence[int] = TARGETS,
    vocab_size: int = VOCAB_SIZE,
    tree_counts: Sequence[int] = (3, 9),
    depths: Sequence[int] = (4, 12),
    n_folds: int = 3,
    settings: ForestSettings = ForestSettings(),
    vocab_path: str | None = None,
) -> DataFrame:
    """Cross-validate tree count and depth for each target, with folds grouped by photo.

    Returns one row per `target`, `n_trees` and `depth` with out-of-fold confusion counts and ROC
    AUC. `is_best` flags the highest AUC, with ties broken by smallest forest.
    """
    split_df = _load_observations(
        spark, data_dir, vocab_size, vocab_path, settings, ["photo_id"]
    )
    observations = materialize(split_df)
    return cross_validate(
        observations, targets, vocab_size, tree_counts, depths, n_folds, settings
    )


def forest_tag_importance(
    spark: SparkSession,
    data_dir: str,
    targets: Sequence[int] = TARGETS,
    vocab_size: int = VOCAB_SIZE,
    settings: ForestSettings = PRESENCE_SETTINGS,
    vocab_path: str | None = None,
) -> DataFrame:
    """Compute tag feature importances for predicting whether a target is a photo's top class.

    Returns one row per `target` and vocabulary tag with its photo count, positive count and
    `importance`, which sums to 1 per target.
    """
    tags, scores = read_archive(spark, data_dir)
    vocabulary = materialize(
        archive.load_or_build_vocabulary(tags, vocab_size, vocab_path)
    )
    df = materialize(
        to_presence_features(archive.labelled_tag_sets(tags, scores, vocabulary))
    )
    forests_without_holdout = [trees.Forest(target, Holdout()) for target in targets]
    forests = fit_forests(df, forests_without_holdout, vocab_size, settings)

    target_col = explode(lit(list(targets)).cast("array<bigint>")).alias("target")
    counts = (
        df.select("class_id", explode("tag_ids").alias("tag_id"))
        .select("*", target_col)
        .groupBy("target", "tag_id")
        .agg(
            count("*").alias("n_photos"),
            expr("count_if(class_id = target) AS n_positive"),
        )
    )
    importance = trees.tag_importance(trees.forests_to_df(spark, forests))
    return (
        vocabulary.select(target_col, "tag_id", "tag")
        .join(counts, ["target", "tag_id"], "left")
        .join(importance, ["target", "tag_id"], "left")
        .fillna(0)
    )


def forest_label_unscored_photos(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    targets: Sequence[int] = TARGETS,
    vocab_size: int = VOCAB_SIZE,
    settings: ForestSettings = PRESENCE_SETTINGS,
    vocab_path: str | None = None,
) -> DataFrame:
    """Predict target classes for unscored photos using forests trained on tag presence.

    Every photo with a vocabulary tag gets a probability estimate. Scored photos also have a label,
    and a subset of them is held out to evaluate the estimates.
    """
    tags, scores = read_archive(spark, data_dir)
    tag_sets = archive.tag_sets(
        tags, archive.load_or_build_vocabulary(tags, vocab_size, vocab_path)
    )
    photos = tag_sets.join(archive.best_classes(scores), "photo_id", "left")
    observations = materialize(to_presence_features(photos))
    labelled = observations.filter("class_id IS NOT NULL")
    trained_forests = fit_forests(
        labelled, init_forests_per_target(targets), vocab_size, settings
    )
    store = Store(spark, out_dir)
    forests = trees.load_forests(
        store.write("models", trees.forests_to_df(spark, trained_forests))
    )
    estimates = scoring.predict(observations, forests, vocab_size)
    columns = [
        "target",
        "photo_id",
        "label",
        "is_test AND label IS NOT NULL AS is_test",
    ]
    return store.write("estimates", estimates.selectExpr(*columns, "probability"))
