"""Hash bucketing, with the bucket count scaled to the data so that each bucket fits in a task."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from taglens.functions.draws import splitmix64
from taglens.session import shuffle_partitions


def bucket_count(spark: SparkSession, total_size: float, bucket_size: float) -> int:
    """Return the required bucket count, rounded up to a multiple of the shuffle partition count."""
    n_partitions = shuffle_partitions(spark)
    return n_partitions * max(1, math.ceil(total_size / bucket_size / n_partitions))


def assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Hash each integer key to a bucket id."""
    return (splitmix64(keys) % np.uint64(n_buckets)).astype(np.int32)


def apply_per_bucket(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group by the integer `bucket` column and apply `func` to each group."""
    partitioned = df.repartitionById(shuffle_partitions(df.sparkSession), "bucket")
    return partitioned.groupBy("bucket").applyInArrow(
        lambda bucket: func(bucket), schema
    )
