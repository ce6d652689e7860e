"""Streaming jobs over a data directory in which each table is a directory of incoming files.

Each job processes the files added since its last run with the same `out_dir` and returns the
cumulative result. If `every` is set (e.g. "1 minute"), it keeps running at that trigger interval.
"""

from pyspark.sql import DataFrame, SparkSession

from taglens.models.byte_model import ByteModel
from taglens.operators.class_names import class_labels
from taglens.sources.tables import read_label_lines, read_stream, read_table
from taglens.streaming import monitors, uploads
from taglens.streaming.feed import AVAILABLE_NOW, Trigger

# Cap the micro-batch size to limit reprocessing after an interruption.
FILES_PER_BATCH = 1000


def _read_input_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return read_stream(
        spark, f"{data_dir}/{table_name}.parquet", table_name, FILES_PER_BATCH
    )


def _trigger(every: str | None) -> Trigger:
    return {"processingTime": every} if every else AVAILABLE_NOW


def follow_vocabulary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    every: str | None = None,
    **settings,
) -> DataFrame:
    """Incrementally update the tag counts and vocabulary as tag files arrive.

    One row per vocabulary tag, with its line count, file count, and first and last seen times.
    """
    files = _read_input_stream(spark, data_dir, "tag_files")
    return uploads.stream_vocabulary(
        files, out_dir, _trigger(every), **settings
    ).finish()


def classify_arrivals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    every: str | None = None,
    **settings,
) -> DataFrame:
    """Classify incoming images and quarantine corrupt ones.

    One row per valid image and `rank`, with the class, its score and its name.
    """
    model = ByteModel.from_table(read_table(spark, data_dir, "model_weights"))
    labels = class_labels(*read_label_lines(spark, data_dir))
    files = _read_input_stream(spark, data_dir, "image_files")
    stream = uploads.stream_image_predictions(
        files, model, labels, out_dir, _trigger(every), **settings
    )
    return stream.finish()


def pair_arrivals(
    spark: SparkSession, data_dir: str, out_dir: str, every: str | None = None
) -> DataFrame:
    """Join incoming images to their tag files, regardless of arrival order.

    One row per pair, with its completion time, the tag file's arrival lag and the tag count.
    """
    images, tags = (
        _read_input_stream(spark, data_dir, name)
        for name in ("image_files", "tag_files")
    )
    return uploads.stream_upload_pairs(images, tags, out_dir, _trigger(every)).finish()


def follow_changes(
    spark: SparkSession, data_dir: str, out_dir: str, every: str | None = None
) -> DataFrame:
    """Consume the change log and quarantine invalid rows.

    One row per changed path, with its latest change, a deletion flag and `n_changes`.
    """
    changes = _read_input_stream(spark, data_dir, "file_changes")
    return uploads.stream_file_changes(changes, out_dir, _trigger(every)).finish()


def follow_class_support(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    every: str | None = None,
    **settings,
) -> DataFrame:
    """Track support per class as predictions arrive.

    One row per class and `day`, with the prediction count, mean score, running total, and whether
    that total is sufficient for training.
    """
    scores = _read_input_stream(spark, data_dir, "photo_scores")
    return monitors.stream_class_support(
        scores, out_dir, _trigger(every), **settings
    ).finish()


def follow_tags_by_class(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    every: str | None = None,
    **settings,
) -> DataFrame:
    """Incrementally aggregate the tags of each confidently predicted class as predictions arrive.

    One row per class and vocabulary tag: pair count, mean score and total pairs for the class.
    """
    scores = _read_input_stream(spark, data_dir, "photo_scores")
    tags = read_table(spark, data_dir, "photo_tags")
    stream = monitors.stream_tags_by_class(
        scores, tags, out_dir, _trigger(every), **settings
    )
    return stream.finish()


def follow_model_quality(
    spark: SparkSession, data_dir: str, out_dir: str, every: str | None = None
) -> DataFrame:
    """Monitor each class model as labelled test examples arrive.

    One row per class and `month`, with the confusion matrix counts and ROC AUC.
    """
    scored_labels = _read_input_stream(spark, data_dir, "scored_labels")
    return monitors.stream_model_quality(
        scored_labels, out_dir, _trigger(every)
    ).finish()
