"""Materialized intermediate results that are computed once and survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from taglens.session import default_settings
from taglens.sources import hadoop

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A result within both limits is safe to collect to the driver and broadcast.
SMALL_ROWS = 50_000
SMALL_BYTES = 32 * 2**20

# Maps each shared folder to this application's scratch subfolder.
_scratch_folders: dict[str, str] = {}

# DataFrame attribute where `materialize` records its output folder. `release` deletes nothing else.
OWN_FOLDER = "_taglens_scratch_folder"


class _MaterializationScope(threading.local):
    """Tracks the DataFrames materialized in this thread's `short_lived_results` block, if any."""

    results: list[DataFrame] | None = None

    def __reduce__(self) -> tuple:
        # Models are pickled for tasks along with the code that loaded them, so omit this state.
        return type(self), ()


_materialization_scope = _MaterializationScope()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, which must be accessible from every node.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="taglens-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/taglens-{label}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder for data that is deleted on application exit."""
    parent = get_shared_folder(spark)
    if parent not in _scratch_folders:
        _scratch_folders[parent] = hadoop.make_temporary_folder(spark, parent)
    return f"{_scratch_folders[parent]}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to the shared folder and read them back. The files are deleted on exit.

    This truncates the lineage and gives Spark accurate size statistics. A join then broadcasts the
    result only if it is small, and otherwise uses a shuffle whose skewed partitions adaptive query
    execution can split, which it cannot do for the output of an aggregation.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.option(hadoop.MARKER_OPTION, "false").parquet(path)
    materialized = spark.read.schema(rows.schema).parquet(path)
    setattr(materialized, OWN_FOLDER, path)
    if _materialization_scope.results is not None:
        _materialization_scope.results.append(materialized)
    return materialized


def materialize_with_metrics(rows: DataFrame, *aggregates: Column | str) -> tuple:
    """Materialize the rows and compute aggregates in one pass, returning (DataFrame, *values).

    Each aggregate is a Column or SQL expression. Nulls, such as the sum or max of no rows, become 0.
    """
    observation = Observation()
    columns = (expr(agg) if isinstance(agg, str) else agg for agg in aggregates)
    metrics = {f"value_{index}": column for index, column in enumerate(columns)}
    materialized = materialize(
        rows.observe(observation, *(metrics[name].alias(name) for name in metrics))
    )
    values = observation.get
    return materialized, *(values[name] or 0 for name in metrics)


def release(*results: DataFrame) -> None:
    """Delete the files backing materialized DataFrames. They must not be read afterwards."""
    for materialized in results:
        if path := vars(materialized).pop(OWN_FOLDER, None):
            hadoop.remove_folder(materialized.sparkSession, path)


@contextmanager
def short_lived_results() -> Iterator[None]:
    """Release results materialized in the block on exit, so long-running streams leak no files."""
    results: list[DataFrame] = []
    outer_results, _materialization_scope.results = (
        _materialization_scope.results,
        results,
    )
    try:
        yield
    finally:
        _materialization_scope.results = outer_results
        release(*results)


def shuffle_cleanup_scope(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which each query's shuffle files are deleted as soon as it finishes."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return default_settings(spark, {setting: "true"})


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_literal_df(
    spark: SparkSession, rows: Iterable[dict], schema: str
) -> DataFrame:
    """Create a small local relation, which has a known size and needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes."""
    match kind:
        case StringType() | BinaryType():
            return coalesce(octet_length(value), lit(0)).cast("long") + 8
        case StructType():
            return sum(
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            )
        case ArrayType(elementType=element_type):
            header_bytes = lit(16).cast("long")
            total = aggregate(
                value,
                header_bytes,
                lambda acc, x: acc + _estimate_value_bytes(x, element_type),
            )
            return coalesce(total, header_bytes)
    return lit(8)


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    return sum(
        _estimate_value_bytes(col(field.name), field.dataType) for field in rows.schema
    )


def _materialize_and_check_size(
    rows: DataFrame, max_rows: int | None = None, max_bytes: int | None = None
) -> tuple[DataFrame, bool]:
    """Return the materialized DataFrame and whether it is within the row and byte limits."""
    max_rows = SMALL_ROWS if max_rows is None else max_rows
    max_bytes = SMALL_BYTES if max_bytes is None else max_bytes
    materialized, n_rows, n_bytes = materialize_with_metrics(
        rows, "count(*)", F.sum(estimate_row_bytes(rows))
    )
    return materialized, n_rows <= max_rows and n_bytes <= max_bytes


def collect_if_small(
    rows: DataFrame, max_rows: int | None = None, max_bytes: int | None = None
) -> pa.Table | None:
    """Collect the rows as an Arrow table, or return None if they exceed either limit."""
    materialized, is_small = _materialize_and_check_size(rows, max_rows, max_bytes)
    table = materialized.toArrow() if is_small else None
    release(materialized)
    return table


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is small enough."""
    materialized, is_small = _materialize_and_check_size(rows)
    if not is_small:
        return materialized
    hinted = broadcast(materialized)
    setattr(hinted, OWN_FOLDER, getattr(materialized, OWN_FOLDER))
    return hinted
