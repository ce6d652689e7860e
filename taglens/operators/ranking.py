"""Skew-resistant ranking, running totals and pagination within groups.

A window partitioned by group processes an entire hot group in one task. These operators instead
range-partition the rows evenly, compute within each partition, and add the contribution of earlier
partitions from an offsets table with one row per partition and group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from taglens.session import shuffle_partitions
from taglens.sources.scratch import broadcast_if_small, materialize

Order = Sequence[Column | str]


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top `k` rows of each group with a 1-based `rank`.

    For `k` up to 1,000, Spark applies the limit before the shuffle, so hot groups cause no skew.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def _range_partition(df: DataFrame, keys: Order) -> DataFrame:
    """Range-partition by `keys`, breaking ties by source partition id to spread duplicate keys."""
    return (
        df.withColumn("origin", spark_partition_id())
        .repartitionByRange(*keys, "origin")
        .drop("origin")
    )


def _sum_preceding_ranges(column: str, group_by: Sequence[str]) -> Column:
    return F.sum(column).over(Window.partitionBy(*group_by).orderBy("range_id")) - col(
        column
    )


def _sum_over_group(column: str, group_by: Sequence[str]) -> Column:
    return F.sum(column).over(Window.partitionBy(*group_by))


def number_rows(df: DataFrame, group_by: Sequence[str], order_by: Order) -> DataFrame:
    """Add each row's 0-based `position` within its group and the `group_size`."""
    keys = [*group_by, *order_by]
    partitioned = materialize(
        _range_partition(df, keys)
        .sortWithinPartitions(*keys)
        .selectExpr(
            "*",
            "spark_partition_id() AS range_id",
            "monotonically_increasing_id() AS seq",
        )
    )
    offsets = (
        partitioned.groupBy(*group_by, "range_id")
        .agg(count("*").alias("n_rows"), F.min("seq").alias("first_seq"))
        .select(
            *group_by,
            "range_id",
            (_sum_preceding_ranges("n_rows", group_by) - col("first_seq")).alias(
                "shift"
            ),
            _sum_over_group("n_rows", group_by).alias("group_size"),
        )
    )
    return partitioned.join(
        broadcast_if_small(offsets), [*group_by, "range_id"]
    ).select(*df.columns, expr("seq + shift AS position"), "group_size")


def running_totals(
    df: DataFrame, group_by: Sequence[str], order_by: Order, columns: Sequence[str]
) -> DataFrame:
    """Add each column's inclusive running sum `<column>_so_far` and group sum `<column>_total`."""
    partitioned = materialize(
        _range_partition(df, [*group_by, *order_by]).withColumn(
            "range_id", spark_partition_id()
        )
    )
    offsets = (
        partitioned.groupBy(*group_by, "range_id")
        .agg(*(F.sum(name).alias(name) for name in columns))
        .select(
            *group_by,
            "range_id",
            *(
                _sum_preceding_ranges(name, group_by).alias(f"{name}_before")
                for name in columns
            ),
            *(
                _sum_over_group(name, group_by).alias(f"{name}_total")
                for name in columns
            ),
        )
    )
    partition_window = (
        Window.partitionBy(*group_by, "range_id")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = (
        (col(f"{name}_before") + F.sum(name).over(partition_window)).alias(
            f"{name}_so_far"
        )
        for name in columns
    )
    return (
        partitioned.repartitionById(shuffle_partitions(df.sparkSession), "range_id")
        .join(broadcast_if_small(offsets), [*group_by, "range_id"])
        .select(*df.columns, *running_sums, *(f"{name}_total" for name in columns))
    )


def paginate(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    page_size: int,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Collect each group's rows into sorted pages of at most `page_size` to bound array size.

    Returns the `key` column, a 0-based `page`, `group_size` and `items`: structs of the `order_by`
    columns followed by `extra_cols`, sorted ascending.
    """
    return (
        number_rows(df.select(key, *order_by, *extra_cols), [key], order_by)
        .groupBy(key, expr(f"int(position DIV {page_size}) AS page"), "group_size")
        .agg(sort_array(collect_list(struct(*order_by, *extra_cols))).alias("items"))
    )


def cluster_by(df: DataFrame, *keys: str) -> DataFrame:
    """Cluster rows by `keys` so that output files are evenly sized and support data skipping."""
    return _range_partition(df, keys).sortWithinPartitions(*keys)
