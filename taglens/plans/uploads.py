"""Jobs that process uploads (raw image and tag files).

Jobs that take `**options` accept the fields of `study.StudyOptions`. Jobs run with the same
`out_dir` and options share their outputs, so images are classified only once.
"""

from pyspark.sql import DataFrame, SparkSession

from taglens.defaults import VOCAB_SIZE
from taglens.functions.text import decode_utf8
from taglens.operators import audit
from taglens.operators.uploads import encode_tag_files, tag_lines
from taglens.operators.vocabulary import build_vocabulary, count_tags
from taglens.plans.study import Study
from taglens.sources.store import Store
from taglens.sources.tables import read_table


def validate_raw_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report unexpected, empty, corrupt and badly encoded input files before an expensive run.

    One row per `path` and `problem`, with the file's `n_bytes`. The problem codes are stray, empty,
    bad_start, bad_end, invalid_utf8, byte_order_mark, mixed_line_ends, blank_line and
    repeated_tag.
    """
    findings = audit.find_file_problems(
        read_table(spark, data_dir, "image_files"),
        read_table(spark, data_dir, "tag_files"),
    )
    return Store(spark, out_dir).write("findings", findings)


def file_pairing_audit(
    spark: SparkSession, data_dir: str, vocab_size: int = VOCAB_SIZE
) -> DataFrame:
    """Report whether each item is eligible for classification, and the reason if it is not.

    One row per `item_id`, with counts of images, valid images, tag files and tag files with a
    vocabulary tag, plus a `status` that is either 'ok' or the first failed check.
    """
    tag_files = read_table(spark, data_dir, "tag_files")
    vocabulary = build_vocabulary(count_tags(tag_lines(tag_files)), vocab_size)
    encoded_tags = encode_tag_files(tag_files, vocabulary)
    return audit.pairing_status(
        read_table(spark, data_dir, "image_files"), encoded_tags
    )


def tag_file_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the tag files to a table with one row per line.

    The columns are `path`, `pos` (zero-based), `item_id` and `tag`. Invalid UTF-8 bytes are
    replaced with U+FFFD.
    """
    lines = tag_lines(read_table(spark, data_dir, "tag_files"))
    decoded_lines = lines.select(
        "path", "pos", "item_id", decode_utf8("tag").alias("tag")
    )
    return Store(spark, out_dir).write("tag_lines", decoded_lines)


def tag_vocabulary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Write the most frequent tags by rank, which also gives their rank-frequency distribution.

    The columns are `tag_id` (zero-based rank), `tag` and `n` (line count across all tag files).
    """
    return Study(spark, data_dir, out_dir, **options).vocabulary.select(
        "tag_id", "tag", "n"
    )


def class_name_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Write the class name lookup table from the label files and report uids with no name.

    The columns are `class_id`, `uid` and `name`. With `strict_names=True`, the job fails if any
    uid has no name.
    """
    return Study(spark, data_dir, out_dir, **options).class_names


def photo_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Write each image's content with its encoded tags and return metadata for the written rows.

    One row per image and tag file pair joined on item id, including corrupt images, with
    `tag_ids` in line order and the size and MD5 of the persisted content.
    """
    return Study(spark, data_dir, out_dir, **options).index.selectExpr(
        "image_path",
        "tag_path",
        "item_id",
        "tag_ids",
        "bigint(length(content)) AS n_bytes",
        "md5(content) AS image_md5",
    )


def classify_tagged_photos(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Write the top-k classes and their names for every photo that has a vocabulary tag.

    One row per photo (keyed by `image_path` and `tag_path`) and one-based `rank`. Untagged images
    are not scored, and corrupt images go to the `quarantine` table.
    """
    return Study(spark, data_dir, out_dir, **options).predictions


def tags_by_class(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """For each class, list the tags of the photos where it is predicted with high confidence.

    One row per vocabulary tag occurrence and prediction above `min_score_by_class`. `n_entries`
    is the row count for the class; single-row groups are dropped.
    """
    return Study(spark, data_dir, out_dir, **options).tags_by_class.select(
        "class_id",
        "image_path",
        "tag_path",
        "pos",
        "tag_id",
        "tag",
        "score",
        "n_entries",
    )


def classes_by_tag(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """For each vocabulary tag, list the classes predicted for the photos with that tag.

    One row per vocabulary tag occurrence and prediction above `min_score_by_tag`. `n_entries` is
    the row count for the tag; single-row groups are dropped.
    """
    return Study(spark, data_dir, out_dir, **options).classes_by_tag.select(
        "tag_id",
        "tag",
        "image_path",
        "tag_path",
        "pos",
        "class_id",
        "score",
        "n_entries",
    )


def classes_to_train(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Write the classes with enough support to train a per-class model.

    One row per class that is in the top-k for more than `min_support` photos, with its list
    position `place`, its `name` and the photo count `n`.
    """
    return Study(spark, data_dir, out_dir, **options).target_list


def class_forest_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Train a random forest per target class on tag features and report its holdout metrics.

    One row per target, with row counts, confusion matrix counts on about 30% of the observations,
    `area_under_pr` and `area_under_roc`. Positive observations are rare, so weak models are
    common.
    """
    return Study(spark, data_dir, out_dir, **options).report


def full_study_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **options
) -> DataFrame:
    """Run or resume the full study, from raw files to models, and count each persisted output.

    One row per `output` with its count `n`. The run fails fast, before any processing, if the
    model or a label file is missing.
    """
    return Study(spark, data_dir, out_dir, **options).run()
