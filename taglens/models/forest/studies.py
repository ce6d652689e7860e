"""Random forest experiments: per-class models, hyperparameter tuning and tag presence models."""

import itertools
from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from taglens.defaults import TRAIN_FRACTION
from taglens.functions import metrics
from taglens.functions.draws import Holdout
from taglens.models.blocks import cached_blocks
from taglens.models.forest.scoring import COUNT_COLUMNS, evaluate_forests
from taglens.models.forest.settings import ForestSettings
from taglens.models.forest.training import train_forests
from taglens.models.forest.trees import ROOT, Forest, Node, forests_to_df, load_forests
from taglens.operators.features import with_split_key
from taglens.session import run_concurrently
from taglens.sources.scratch import create_literal_df, materialize
from taglens.sources.store import Store

REPORT_SCHEMA = ", ".join(
    [f"{name} bigint" for name in ("class_id", *COUNT_COLUMNS)]
    + ["area_under_pr double", "area_under_roc double"]
)


def init_forests_per_target(
    targets: Sequence[int], train_fraction: float = TRAIN_FRACTION
) -> list[Forest]:
    """Create an untrained forest per target, with its train/test split as in `split_per_target`."""
    return [
        Forest(target, Holdout.random(train_fraction, target)) for target in targets
    ]


def to_presence_features(photos: DataFrame) -> DataFrame:
    """Convert (photo_id, tag_ids, class_id) rows to forest input with binary tag features."""
    return with_split_key(photos, "photo_id").withColumn("score", lit(1.0))


def fit_forests(
    rows: DataFrame, forests: Sequence[Forest], width: int, settings: ForestSettings
) -> list[Forest]:
    """Train forests on rows with the columns `blocks.COLUMNS`."""
    with cached_blocks(rows, width) as blocks:
        return train_forests(blocks, forests, width, settings)


def train_per_class(
    rows: DataFrame,
    targets: Sequence[int],
    width: int,
    store: Store,
    settings: ForestSettings = ForestSettings(),
    train_fraction: float = TRAIN_FRACTION,
    targets_per_batch: int = 256,
    max_concurrent_batches: int = 2,
) -> DataFrame:
    """Train, store and evaluate a forest per target, and return the stored report.

    Each batch of targets writes its models to the store's `models` and its evaluations to `report`.
    A restart trains only the targets without a model and evaluates only those without a report,
    so an interruption loses at most the `max_concurrent_batches` batches in progress.
    """
    model_store = store.child("models")
    report_store = store.child("report")
    model_store.claim(
        {**asdict(settings), "width": width, "train_fraction": train_fraction}
    )
    targets_by_part = {
        part: [row.target for row in model_store.read(part).select("target").collect()]
        for part in model_store.finished()
    }
    pending_targets = sorted(set(targets).difference(*targets_by_part.values()))
    with cached_blocks(rows, width) as blocks:

        def write_report(part: str, forests: Sequence[Forest]) -> None:
            report_store.write(part, evaluate_forests(blocks, forests).drop("forest"))

        def train_batch(batch: Sequence[int]) -> None:
            part = f"from-class-{batch[0]}"
            forests = train_forests(
                blocks, init_forests_per_target(batch, train_fraction), width, settings
            )
            model_store.write(part, forests_to_df(store.spark, forests))
            write_report(part, forests)

        for part in sorted(targets_by_part.keys() - report_store.finished().keys()):
            write_report(
                part, load_forests(model_store.read(part), targets_by_part[part])
            )
        batches = itertools.batched(pending_targets, targets_per_batch)
        run_concurrently(store.spark, train_batch, batches, max_concurrent_batches)
    return report_store.read_all(REPORT_SCHEMA)


def cross_validate(
    rows: DataFrame,
    targets: Sequence[int],
    width: int,
    tree_counts: Sequence[int],
    depths: Sequence[int],
    n_folds: int,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Compute out-of-fold confusion counts for every target, tree count and depth.

    Rows are assigned to folds by split key. Smaller forests are subsets of the largest, so only the
    largest is trained, once per target and fold, then pruned to evaluate each combination.
    """
    untrained = [
        Forest(target, fold) for target in targets for fold in Holdout.folds(n_folds)
    ]
    max_settings = replace(settings, n_trees=max(tree_counts), depth=max(depths))
    with cached_blocks(rows, width) as blocks:
        # A fold with no positive training rows must still be scored, so always predict negative.
        trained = [
            replace(forest, trees=forest.trees or [{ROOT: Node(0, 0)}])
            for forest in train_forests(blocks, untrained, width, max_settings)
        ]
        trials = list(itertools.product(trained, tree_counts, depths))
        pruned = [forest.pruned(n_trees, depth) for forest, n_trees, depth in trials]
        metrics_df = materialize(evaluate_forests(blocks, pruned))
    param_grid_df = create_literal_df(
        rows.sparkSession,
        (
            {"forest": i, "n_trees": n, "depth": depth}
            for i, (_, n, depth) in enumerate(trials)
        ),
        "forest int, n_trees int, depth int",
    )
    rank_window = "(PARTITION BY target ORDER BY area_under_roc DESC, n_trees, depth)"
    return (
        metrics_df.join(param_grid_df, "forest")
        .groupBy(col("class_id").alias("target"), "n_trees", "depth")
        .agg(
            *(F.max(name).alias(name) for name in ("n_observations", "n_positive")),
            *(F.sum(name).alias(name) for name in metrics.OUTCOMES),
        )
        .withColumn("area_under_roc", metrics.area_under_roc())
        .withColumn("is_best", expr(f"row_number() OVER {rank_window} = 1"))
    )
