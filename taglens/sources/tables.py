"""Input table schemas and readers. Each table is a file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from taglens.functions.text import split_lines

FILE_SCHEMA = "path string, modified_at timestamp, n_bytes bigint, content binary"
LINE_SCHEMA = "line_no bigint, line string"

SCHEMAS = {
    # Uploads: raw files, and a change log of subsequent writes and deletes.
    "image_files": FILE_SCHEMA,
    "jpeg_files": FILE_SCHEMA,
    "tag_files": FILE_SCHEMA,
    "file_changes": (
        "change_id bigint, path string, op string, modified_at timestamp, content binary"
    ),
    # The image models and their two label files.
    "networks": (
        "network_id bigint, input_name string, layout string, output_name string, content binary"
    ),
    "model_weights": "class_id bigint, bias double, weights array<double>",
    "synset_lines": LINE_SCHEMA,
    "class_map_lines": LINE_SCHEMA,
    # Archive: tags and classifier output for photos whose source files no longer exist.
    "photo_tags": "photo_id bigint, pos int, tag string, tagged_at timestamp",
    "photo_scores": "photo_id bigint, class_id bigint, score double, scored_at timestamp",
    "score_vectors": "photo_id bigint, scores array<double>",
    # Scored test examples for the one-vs-rest models.
    "scored_labels": (
        "class_id bigint, prediction double, probability double, label double, tested_at timestamp"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, failing fast if the table is missing."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_archive(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the `photo_tags` and `photo_scores` tables."""
    return read_table(spark, data_dir, "photo_tags"), read_table(
        spark, data_dir, "photo_scores"
    )


def read_label_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the `synset_lines` and `class_map_lines` tables."""
    return (
        read_table(spark, data_dir, "synset_lines"),
        read_table(spark, data_dir, "class_map_lines"),
    )


def read_label_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw text label file as (line_no, line) rows with 1-based line numbers."""
    lines = spark.read.text(path, wholetext=True).select(
        posexplode(split_lines("value"))
    )
    return lines.selectExpr("pos + 1L AS line_no", "col AS line")


def read_stream(
    spark: SparkSession,
    source_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `source_dir` using the named table's schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)
