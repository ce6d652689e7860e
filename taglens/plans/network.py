"""Jobs that run a pretrained neural network on real photographs.

A network is specified by its id in the `networks` table, an ONNX file path, or an `OnnxNetwork`
instance. Images are read from the `jpeg_files` table unless `study.StudyOptions` specifies
another table, a file pattern or a file table.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from taglens.functions.files import IMAGE, item_id
from taglens.models.onnx_network import OnnxNetwork
from taglens.operators.classification import compare_models, predict_vectors
from taglens.operators.similarity import count_shared_tags, similar_pictures
from taglens.operators.uploads import keyed_images, tag_lines
from taglens.plans.study import Study
from taglens.sources.scratch import create_literal_df
from taglens.sources.tables import read_table

Network = int | str | OnnxNetwork

NETWORK_SETTINGS = (
    *("input_name", "output_name", "layout", "side", "mean", "std", "gives_logits"),
    *("batch_size", "region_bytes", "max_pixels"),
)

IMAGE_SCHEMA = "path string, item_id string, content binary"


def _load_network(spark: SparkSession, data_dir: str, network: Network) -> OnnxNetwork:
    match network:
        case int():
            return OnnxNetwork.from_table(
                read_table(spark, data_dir, "networks"), network
            )
        case str():
            return OnnxNetwork.from_file(spark, network)
    return network


def _create_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    network: Network,
    options: dict,
) -> Study:
    settings = {name: options.pop(name) for name in NETWORK_SETTINGS if name in options}
    classifier = replace(_load_network(spark, data_dir, network), **settings)
    options = {"image_table": "jpeg_files", **options}
    return Study(spark, data_dir, out_dir, classifier=classifier, **options)


def _run_on_all_images(
    study: Study, name: str, infer: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Save inference results for all images, quarantine unreadable ones and return valid rows."""
    empty_df = create_literal_df(study.spark, [], IMAGE_SCHEMA)

    def process_batch(batch: DataFrame) -> DataFrame:
        return infer(batch.select(empty_df.columns))

    schema = process_batch(empty_df).schema.toDDL()
    results = study.from_contents(
        name, schema, study.image_files, keyed_images, process_batch
    )
    unreadable = results.filter("problem IS NOT NULL").select(
        "path", "item_id", "problem"
    )
    study.store.resume("quarantine", lambda: unreadable)
    return results.filter("problem IS NULL")


def classify_with_pretrained_network(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    network: Network = 1,
    **options,
) -> DataFrame:
    """Decode and classify the tagged JPEGs, and save each photo's top classes with their names.

    Returns one row per photo and `rank`. Every tagged image has either predictions or a row in the
    `quarantine` table. `options` accepts `NETWORK_SETTINGS` (e.g. tensor names) and `StudyOptions`.
    """
    return _create_study(spark, data_dir, out_dir, network, options).predictions


def network_study_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    network: Network = 1,
    **options,
) -> DataFrame:
    """Run or resume the full study on real JPEGs with a network, and summarise it by class.

    Returns one row per predicted class with its name, prediction count, frequent-class flag, entry
    counts in both groupings and, for targets, the forest's holdout results and ROC AUC. `options`
    accepts `NETWORK_SETTINGS` (e.g. tensor names) and `StudyOptions`.
    """
    return _create_study(spark, data_dir, out_dir, network, options).by_class()


def compare_networks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    old: Network = 1,
    new: Network = 2,
    **options,
) -> DataFrame:
    """Compare the predictions of two networks on all JPEGs, including untagged ones.

    Returns one row per readable image with each network's top class and score, whether the class
    changed (`is_changed`), and the fraction of score mass that moved between classes (`shift`).
    Unreadable images go to the `quarantine` table. `options` accepts `StudyOptions`, such as input
    locations.
    """
    old, new = (_load_network(spark, data_dir, network) for network in (old, new))
    options = {"image_table": "jpeg_files", **options}
    purpose = f"compare with {new.fingerprint()}"
    study = Study(spark, data_dir, out_dir, classifier=old, purpose=purpose, **options)
    results = _run_on_all_images(
        study, "comparison", lambda batch: compare_models(batch, old, new)
    )
    return results.selectExpr(
        *("path", "item_id", "old_class", "old_score", "new_class", "new_score"),
        "old_class != new_class AS is_changed",
        "shift",
    )


def look_alike_photos(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    network: Network = 1,
    feature_name: str = "pool:0",
    k: int = 5,
    min_recall: float = 0.95,
    **options,
) -> DataFrame:
    """Save each JPEG's features, find its nearest neighbours, and count shared tags per pair.

    Returns one row per readable image (tagged or not) and `rank` with the `neighbour_path`, the
    Euclidean `distance` between their `feature_name` tensors, and `n_shared_tags`. Measured recall
    is written to the `search` table, and unreadable images go to `quarantine`. `options` accepts
    `NETWORK_SETTINGS` and `StudyOptions`.
    """
    options |= {
        "output_name": feature_name,
        "purpose": f"{k} look-alikes at recall {min_recall}",
    }
    study = _create_study(spark, data_dir, out_dir, network, options)

    def embed(images: DataFrame) -> DataFrame:
        vectors = predict_vectors(images, study.classifier, "features")
        return vectors.withColumn("features", vectors.features.cast("array<float>"))

    def find_neighbours() -> DataFrame:
        result = similar_pictures(
            _run_on_all_images(study, "features", embed), k, min_recall
        )
        report = create_literal_df(spark, [result._asdict()], "beam int, recall double")
        study.store.resume("search", lambda: report)
        id_cols = {
            "item_id": item_id("path", IMAGE),
            "other_item": item_id("neighbour_path", IMAGE),
        }
        pairs = result.pairs.withColumns(id_cols)
        return count_shared_tags(pairs, tag_lines(study.tag_files)).drop(*id_cols)

    return study.store.resume("look_alikes", find_neighbours)
