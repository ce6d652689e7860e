"""Data quality checks for raw input files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    expr,
    is_valid_utf8,
    length,
    lit,
    size,
    startswith,
    when,
)

from taglens.functions.files import (
    IMAGE,
    TAGS,
    has_jpeg_end_marker,
    image_validation_error,
    is_kind,
    has_jpeg_start_marker,
)
from taglens.functions.text import decode_latin1, split_lines
from taglens.operators.uploads import keyed_images

UTF8_BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# CRLF, a lone CR and a lone LF.
LINE_END_STYLES = (r"\r\n", r"\r(?!\n)", r"(?<!\r)\n")


def _image_checks() -> dict[str, Column]:
    return {
        "bad_start": ~has_jpeg_start_marker("content"),
        "bad_end": ~has_jpeg_end_marker("content"),
    }


def _tag_file_checks() -> dict[str, Column]:
    text = decode_latin1("content")
    lines = split_lines(text)
    return {
        "invalid_utf8": ~is_valid_utf8(col("content").cast("string")),
        "byte_order_mark": startswith("content", lit(UTF8_BYTE_ORDER_MARK)),
        "mixed_line_ends": sum(
            text.rlike(style).cast("int") for style in LINE_END_STYLES
        )
        > 1,
        "blank_line": array_contains(lines, ""),
        "repeated_tag": size(array_distinct(lines)) < size(lines),
    }


def _run_checks(files: DataFrame, kind: str, checks: dict[str, Column]) -> DataFrame:
    problems = (
        when(~is_kind("path", kind), lit(["stray"]))
        .when(length("content") == 0, lit(["empty"]))
        .otherwise(array(*(when(failed, name) for name, failed in checks.items())))
    )
    return files.select("path", explode(problems).alias("problem"), "n_bytes").filter(
        "problem IS NOT NULL"
    )


def find_file_problems(image_files: DataFrame, tag_files: DataFrame) -> DataFrame:
    """Return (path, problem, n_bytes) per file and failed check, in one scan without a shuffle.

    Files of an unexpected kind (`stray`) and empty files are reported with only that problem.
    """
    return _run_checks(image_files, IMAGE, _image_checks()).unionByName(
        _run_checks(tag_files, TAGS, _tag_file_checks())
    )


def pairing_status(image_files: DataFrame, encoded_tags: DataFrame) -> DataFrame:
    """Return file counts per item id and the first reason, if any, it is dropped or duplicated."""
    images = keyed_images(image_files).select(
        "item_id", image_validation_error("content").isNull().alias("is_sound")
    )
    tag_files = encoded_tags.selectExpr("item_id", "size(tag_ids) > 0 AS is_tagged")
    status_sql = """
        CASE WHEN n_images = 0 THEN 'no_image'
             WHEN n_tag_files = 0 THEN 'no_tag_file'
             WHEN n_tagged = 0 THEN 'no_vocabulary_tag'
             WHEN n_sound = 0 THEN 'broken_image'
             WHEN n_sound > 1 OR n_tagged > 1 THEN 'multiplied'
             ELSE 'ok' END"""
    return (
        images.unionByName(tag_files, allowMissingColumns=True)
        .groupBy("item_id")
        .agg(
            count("is_sound").alias("n_images"),
            count_if("is_sound").alias("n_sound"),
            count("is_tagged").alias("n_tag_files"),
            count_if("is_tagged").alias("n_tagged"),
        )
        .withColumn("status", expr(status_sql))
    )
