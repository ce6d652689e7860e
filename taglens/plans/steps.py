"""Jobs for individual study steps, exposing intermediate tables that no other job returns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, transform

from taglens.defaults import (
    MIN_CONFIDENT_SCORE,
    MIN_SUPPORT,
    MIN_DISPLAY_SCORE,
    VOCAB_SIZE,
)
from taglens.functions.text import decode_latin1, raw_bytes, decode_utf8, split_lines
from taglens.models.byte_model import ByteModel
from taglens.operators import archive, classification, features, pairs, uploads
from taglens.operators.vocabulary import with_tags
from taglens.sources.scratch import materialize
from taglens.sources.tables import read_archive, read_table


def split_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag file's item id and an array of its tags in file order."""
    tags = transform(
        split_lines(decode_latin1("content")), lambda line: decode_utf8(raw_bytes(line))
    )
    files = uploads.keyed_tag_files(read_table(spark, data_dir, "tag_files"))
    return files.select("path", "item_id", tags.alias("tags"))


def batch_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full score vector for each valid image, in ascending class id order."""
    model = ByteModel.from_table(read_table(spark, data_dir, "model_weights"))
    images = uploads.keyed_images(read_table(spark, data_dir, "image_files"))
    return classification.score_vectors(
        images.select("path", "item_id", "content"), model
    )


def vocabulary_ids(
    spark: SparkSession, data_dir: str, vocab_size: int = VOCAB_SIZE
) -> DataFrame:
    """Return the archive vocabulary, the lookup table for the tag ids in all archive jobs.

    Save it as Parquet and pass it to those jobs as `vocab_path` to skip counting tags.
    """
    return archive.load_or_build_vocabulary(
        read_table(spark, data_dir, "photo_tags"), vocab_size
    )


def class_support(
    spark: SparkSession,
    data_dir: str,
    vocab_size: int = VOCAB_SIZE,
    min_support: int = MIN_SUPPORT,
    vocab_path: str | None = None,
) -> DataFrame:
    """Count archive observations per class and flag classes with enough support for training."""
    tags, scores = read_archive(spark, data_dir)
    vocabulary = archive.load_or_build_vocabulary(tags, vocab_size, vocab_path)
    observations = features.observations(tags, scores, vocabulary)
    return classification.class_support(observations).withColumn(
        "is_frequent", col("n") > min_support
    )


def _groups(
    spark: SparkSession,
    data_dir: str,
    vocab_size: int,
    vocab_path: str | None,
    min_score: float,
    leading_cols: Sequence[str],
) -> DataFrame:
    tags, scores = read_archive(spark, data_dir)
    vocabulary = materialize(
        archive.load_or_build_vocabulary(tags, vocab_size, vocab_path)
    )
    tag_class_pairs = pairs.archive_pairs(
        tags, archive.filter_by_score(scores, min_score), vocabulary
    )
    filtered_pairs = with_tags(
        pairs.filter_groups_by_size(materialize(tag_class_pairs), leading_cols[0]),
        vocabulary,
    )
    return filtered_pairs.select(*leading_cols, "photo_id", "pos", "score", "n_entries")


def pairs_by_class(
    spark: SparkSession,
    data_dir: str,
    vocab_size: int = VOCAB_SIZE,
    min_score: float = MIN_CONFIDENT_SCORE,
    vocab_path: str | None = None,
) -> DataFrame:
    """List the tags for each confidently predicted class (archive version of `tags_by_class`)."""
    leading_cols = ["class_id", "tag_id", "tag"]
    return _groups(spark, data_dir, vocab_size, vocab_path, min_score, leading_cols)


def pairs_by_tag(
    spark: SparkSession,
    data_dir: str,
    vocab_size: int = VOCAB_SIZE,
    min_score: float = MIN_DISPLAY_SCORE,
    vocab_path: str | None = None,
) -> DataFrame:
    """List the predicted classes for each vocabulary tag (archive version of `classes_by_tag`)."""
    leading_cols = ["tag_id", "tag", "class_id"]
    return _groups(spark, data_dir, vocab_size, vocab_path, min_score, leading_cols)
