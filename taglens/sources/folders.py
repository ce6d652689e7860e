"""Distributed listing and reading of folder trees with many small files.

Spark's `binaryFile` source skips empty files and names that begin with `_` or `.`, and it keeps
the whole listing on the driver. Here the listing is a DataFrame, so it scales to any size and can
be filtered, for example to files not yet ingested, before any content is read.

Tasks access files through Hadoop with the session's configuration and credentials, so any file
system that Spark supports works. Folder listings are streamed page by page, never fully loaded.
"""

import glob

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, length
from pyspark.sql.types import StructType

from taglens import jvm
from taglens.sources import hadoop
from taglens.sources.scratch import materialize_with_metrics

# A null `n_bytes` marks an entry for the next pass: a folder to list or a path to stat.
ENTRY_SCHEMA = "path string, is_folder boolean, micros bigint, n_bytes bigint"

# Maximum subfolders a task lists beyond its input. The rest are deferred to the next pass.
SUBFOLDERS_PER_TASK = 256

# Listing a mounted folder returns only names. A task stats this many and defers the rest.
ENTRIES_PER_PAGE = 10_000

# Reads are partitioned by size, with a fixed cost added for opening each file.
BYTES_PER_TASK = 256 * 2**20
BYTES_PER_OPEN = 16 * 2**10

# Per-task limits on concurrent reads and prefetched bytes. No read starts while the buffer is full.
FILES_AT_ONCE = 16
BYTES_AHEAD = 32 * 2**20


def _globs_to_regex(*patterns: str) -> str:
    return "|".join(
        glob.translate(pat, recursive=True, include_hidden=True) for pat in patterns
    )


def _resolve_root_and_conf(spark: SparkSession, root: str) -> tuple:
    return hadoop.qualify_path(spark, root), hadoop.serializable_conf(spark)


def _walk(pending: DataFrame, root: str, pattern: str, allowance: int) -> DataFrame:
    """Stat pending paths and list pending folders, plus up to `allowance` subfolders per task."""
    segments = pattern.split("/")
    prefixes = ("/".join(segments[: depth + 1]) for depth in range(len(segments)))
    options = (
        _globs_to_regex(pattern),
        _globs_to_regex(*prefixes),
        allowance,
        ENTRIES_PER_PAGE,
    )
    arguments = *_resolve_root_and_conf(pending.sparkSession, root), *options
    return jvm.map_partitions(
        pending, "Folders$Walk", arguments, StructType.fromDDL(ENTRY_SCHEMA)
    )


def list_files(spark: SparkSession, root: str, pattern: str = "**") -> DataFrame:
    """Return (path, modified_at, n_bytes) for files whose path relative to `root` matches a glob.

    `*` matches within a folder and `**` matches recursively. The tree is traversed in passes. Each
    pass distributes unlisted folders, and the deferred entries of large ones, across the cluster.
    """
    if not hadoop.exists(spark, root):
        raise FileNotFoundError(root)
    pending = spark.sql("SELECT '' AS path, true AS is_folder")
    max_subfolders = 0
    files = None
    while True:
        walked = _walk(pending, root, pattern, max_subfolders)
        entries, n_pending = materialize_with_metrics(
            walked, "count_if(n_bytes IS NULL)"
        )
        new_files = entries.filter("n_bytes IS NOT NULL")
        files = new_files if files is None else files.union(new_files)
        if not n_pending:
            return files.selectExpr(
                "path", "timestamp_micros(micros) AS modified_at", "n_bytes"
            )
        pending = entries.filter("n_bytes IS NULL").select("path", "is_folder")
        pending = pending.repartition(spark.sparkContext.defaultParallelism, "path")
        max_subfolders = SUBFOLDERS_PER_TASK


def read_files(listing: DataFrame, root: str) -> DataFrame:
    """Add raw `content` to rows of `list_files`, balancing reads across tasks regardless of folder.

    Storage latency dominates the cost of small files, so each task reads several concurrently.
    """
    spark = listing.sparkSession
    total_cost = listing.selectExpr(f"sum(n_bytes + {BYTES_PER_OPEN})").first()[0] or 0
    n_tasks = max(spark.sparkContext.defaultParallelism, total_cost // BYTES_PER_TASK)
    reordered = listing.select(
        "path", "n_bytes", *listing.drop("path", "n_bytes").columns
    )
    partitioned = reordered.repartition(n_tasks, *reordered.columns)
    schema = partitioned.withColumn("content", expr("binary(NULL)")).schema
    arguments = *_resolve_root_and_conf(spark, root), FILES_AT_ONCE, BYTES_AHEAD
    files = jvm.map_partitions(partitioned, "Folders$Read", arguments, schema)
    with_actual_size = files.withColumn("n_bytes", length("content").cast("bigint"))
    return with_actual_size.select(*listing.columns, "content")


def scan_files(spark: SparkSession, root: str, pattern: str = "**") -> DataFrame:
    """Read the matching files under `root`, using the schema of `image_files` and `tag_files`."""
    return read_files(list_files(spark, root, pattern), root)
