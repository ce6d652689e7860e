"""Operations on the change log of file writes and deletes.

Versions of a path are ordered by timestamp. On a tie, a directly loaded file takes precedence over
any change, and a higher change id over a lower one. The current state of a path is its latest
version, so the result is independent of how changes are ordered, duplicated or batched, provided
that deletes are retained as tombstones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull

IS_VALID = "op <=> 'delete' OR (op <=> 'put' AND content IS NOT NULL)"


def recency() -> Column:
    """Build the version sort key from `modified_at` and `change_id` (null for a loaded file)."""
    return expr("struct(modified_at, change_id IS NULL AS is_loaded, change_id)")


def as_initial_versions(files: DataFrame) -> DataFrame:
    """Convert loaded files to initial versions with a null `change_id`."""
    return files.selectExpr("*", "bigint(NULL) AS change_id", "false AS is_deleted")


def invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct changes that are neither a delete nor a put with content."""
    return changes.filter(f"NOT ({IS_VALID})").distinct()


def valid_changes(changes: DataFrame) -> DataFrame:
    """Return valid changes as (path, modified_at, change_id, is_deleted, content).

    `content` is null for deletes.
    """
    return changes.filter(IS_VALID).selectExpr(
        "path",
        "modified_at",
        "change_id",
        "op = 'delete' AS is_deleted",
        "if(op = 'put', content, NULL) AS content",
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each path.

    Partial aggregation emits one row per path from each task, so hot paths do not cause skew.
    """
    return (
        valid_changes(changes)
        .groupBy("path")
        .agg(expr("max(struct(modified_at, change_id, is_deleted, content)) AS latest"))
        .select("path", "latest.*")
    )


def filter_newer_versions(
    versions: DataFrame, stored: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Keep versions newer than their path's stored row, if any, adding that row's `extra_cols`."""
    stored_versions = stored.select(
        "path", recency().alias("stored_recency"), *extra_cols
    )
    return (
        versions.join(stored_versions, "path", "left")
        .filter(isnull("stored_recency") | (recency() > col("stored_recency")))
        .drop("stored_recency")
    )
