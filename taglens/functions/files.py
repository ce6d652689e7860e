"""Column expressions for detecting file kinds, parsing item ids and validating images."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    endswith,
    length,
    lit,
    startswith,
    substr,
    substring_index,
    when,
)

IMAGE = "image"
TAGS = "tags"
OTHER = "other"

# Case-sensitive (prefix, suffix) of the base name for each file kind.
NAME_AFFIXES = {IMAGE: ("im", ".jpg"), TAGS: ("tags", ".txt")}

# JPEG start-of-image (SOI) and end-of-image (EOI) markers.
JPEG_START = b"\xff\xd8"
JPEG_END = b"\xff\xd9"


def base_name(path: Column | str) -> Column:
    """Return the part of a path after its last slash."""
    return substring_index(path, "/", -1)


def is_kind(path: Column | str, kind: str) -> Column:
    """Return whether the path matches the naming pattern for `kind`."""
    prefix, suffix = NAME_AFFIXES[kind]
    return endswith(path, lit(suffix)) & startswith(base_name(path), lit(prefix))


def file_kind(path: Column | str) -> Column:
    """Classify a path as 'image', 'tags' or, if unrecognized, 'other'."""
    return (
        when(is_kind(path, IMAGE), IMAGE)
        .when(is_kind(path, TAGS), TAGS)
        .otherwise(OTHER)
    )


def item_id(path: Column | str, kind: str) -> Column:
    """Extract the string join key for an image and its tags: `tags03.v2.txt` gives '03'."""
    prefix, _ = NAME_AFFIXES[kind]
    return substr(substring_index(base_name(path), ".", 1), lit(len(prefix) + 1))


def parse_item_id(path: Column | str) -> Column:
    """Return the item id of an image or tag file, or null for any other file."""
    return coalesce(
        *(when(is_kind(path, kind), item_id(path, kind)) for kind in NAME_AFFIXES)
    )


def has_jpeg_start_marker(content: Column | str) -> Column:
    """Return whether the content starts with the JPEG start marker."""
    return startswith(content, lit(JPEG_START))


def has_jpeg_end_marker(content: Column | str) -> Column:
    """Return whether the content ends with the JPEG end marker."""
    return endswith(content, lit(JPEG_END))


def image_validation_error(content: Column | str) -> Column:
    """Return an image's first validation error, or null if it is valid."""
    return (
        when(length(content) == 0, "empty")
        .when(~has_jpeg_start_marker(content), "bad_start")
        .when(~has_jpeg_end_marker(content), "bad_end")
    )
