"""Parse human-readable class names from the model's two label files, given as (line_no, line).

The class map assigns a uid to each class, and the synset file maps each uid to a name. In both
files, the last entry for a key wins and unrecognised lines are ignored.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, last, max_by, regexp_extract, when

# Patterns for the three recognised line formats.
SYNSET_LINE = r"\A([^\t]+)\t([^\t]*)"
CLASS_LINE = r"\A  target_class: ([0-9]+)\z"
UID_LINE = r'\A  target_class_string: "([^"]*)"\z'


class UnnamedClassError(ValueError):
    """Raised when a class's uid has no entry in the synset file."""


def parse_synset_names(synset_lines: DataFrame) -> DataFrame:
    """Parse the synset file into (uid, name), keeping names verbatim."""
    return (
        synset_lines.filter(col("line").rlike(SYNSET_LINE))
        .groupBy(regexp_extract("line", SYNSET_LINE, 1).alias("uid"))
        .agg(max_by(regexp_extract("line", SYNSET_LINE, 2), "line_no").alias("name"))
    )


def parse_class_synsets(class_map_lines: DataFrame) -> DataFrame:
    """Parse the class map into (class_id, uid, line_no).

    Each uid line belongs to the nearest preceding class line. An unpartitioned window is safe
    because the class map describes one model and does not grow with the number of photos.
    """
    line = col("line")
    class_id_str = when(line.rlike(CLASS_LINE), regexp_extract(line, CLASS_LINE, 1))
    current_class = last(class_id_str, ignorenulls=True).over(Window.orderBy("line_no"))
    return (
        class_map_lines.filter(line.rlike(f"{CLASS_LINE}|{UID_LINE}"))
        .withColumn("class_id", current_class.try_cast("bigint"))
        .filter(line.rlike(UID_LINE) & col("class_id").isNotNull())
        .groupBy("class_id")
        .agg(
            max_by(regexp_extract(line, UID_LINE, 1), "line_no").alias("uid"),
            F.max("line_no").alias("line_no"),
        )
    )


def class_labels(synset_lines: DataFrame, class_map_lines: DataFrame) -> DataFrame:
    """Return (class_id, uid, line_no, name) per class with a uid; `name` is null if missing."""
    return (
        parse_class_synsets(class_map_lines)
        .join(parse_synset_names(synset_lines), "uid", "left")
        .select("class_id", "uid", "line_no", "name")
    )


def named_classes(labels: DataFrame) -> DataFrame:
    """Return (class_id, uid, name) for the classes whose uid has a name."""
    return labels.filter("name IS NOT NULL").drop("line_no")


def unnamed_classes(labels: DataFrame) -> DataFrame:
    """Return (class_id, uid, line_no) for the classes whose uid has no name."""
    return labels.filter("name IS NULL").drop("name")


def validate_class_names(labels: DataFrame) -> None:
    """Raise `UnnamedClassError` unless every class's uid has a name."""
    n_unnamed, example = (
        unnamed_classes(labels).selectExpr("count(*)", "min(uid)").first()
    )
    if n_unnamed:
        raise UnnamedClassError(
            f"{n_unnamed} class(es) have a uid with no name, e.g. {example!r}"
        )


def with_class_names(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the `name` of each row's `class_id`, or '' if it has none.

    Pass `labels` through `broadcast_if_small` once beforehand and reuse the result across calls.
    """
    return df.join(labels.select("class_id", "name"), "class_id", "left").select(
        *df.columns, expr("coalesce(name, '') AS name")
    )
