"""Parse uploaded files: extract item IDs, explode and encode tags, and join images with tags.

`files` is any DataFrame with `path` and `content` columns. Tags are kept as raw bytes throughout.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    expr,
    posexplode,
    posexplode_outer,
    sort_array,
)

from taglens.functions.files import IMAGE, TAGS, is_kind, item_id
from taglens.functions.text import decode_latin1, raw_bytes, split_lines
from taglens.operators.vocabulary import with_tag_ids


def _filter_by_kind(files: DataFrame, kind: str) -> DataFrame:
    return files.filter(is_kind("path", kind)).withColumn(
        "item_id", item_id("path", kind)
    )


def keyed_images(files: DataFrame) -> DataFrame:
    """Filter to image files and add the `item_id` join key."""
    return _filter_by_kind(files, IMAGE)


def keyed_tag_files(files: DataFrame) -> DataFrame:
    """Filter to tag files and add the `item_id` join key."""
    return _filter_by_kind(files, TAGS)


def tag_lines(files: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode tag files into one row per line, with a zero-based `pos` and a binary `tag`.

    If `keep_empty` is true, an empty file produces one row with both columns null.
    """
    explode = posexplode_outer if keep_empty else posexplode
    return (
        keyed_tag_files(files)
        .select(
            "*", explode(split_lines(decode_latin1("content"))).alias("pos", "line")
        )
        .withColumn("tag", raw_bytes("line"))
        .drop("content", "line")
    )


def encode_tag_files(files: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Encode each tag file as a (tag_path, item_id, tag_ids, positions) row.

    `tag_ids` lists the file's in-vocabulary tags in line order, including duplicates, and
    `positions` holds their line numbers. Both are empty if the file has no in-vocabulary tags.
    """
    matched_tag = expr("if(tag_id IS NULL, NULL, struct(pos, tag_id))")
    return (
        with_tag_ids(tag_lines(files, keep_empty=True), vocabulary, "left")
        .groupBy("path", "item_id")
        .agg(sort_array(collect_list(matched_tag)).alias("known"))
        .selectExpr(
            "path AS tag_path",
            "item_id",
            "known.tag_id AS tag_ids",
            "known.pos AS positions",
        )
    )


def drop_untagged(df: DataFrame) -> DataFrame:
    """Drop rows with no in-vocabulary tags."""
    return df.filter("size(tag_ids) > 0")


def join_images_tags(images: DataFrame, encoded: DataFrame) -> DataFrame:
    """Inner join images with encoded tag files on `item_id`.

    Pass tables read from storage so Spark can broadcast the tags if they are small, or otherwise
    split skewed item IDs. Pass only the image metadata to avoid shuffling image content.
    """
    return images.join(encoded, "item_id")


def tagged_images(images: DataFrame, encoded: DataFrame) -> DataFrame:
    """Filter to images with an in-vocabulary tag in any tag file, without duplicating rows."""
    return images.join(drop_untagged(encoded).select("item_id"), "item_id", "left_semi")


def with_tag_files(images: DataFrame, encoded: DataFrame) -> DataFrame:
    """Join each image row to every matching tag file that has an in-vocabulary tag."""
    return images.join(drop_untagged(encoded), "item_id")
