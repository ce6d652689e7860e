"""Jobs that write image content or network outputs resume from the last completed batch."""

from contextlib import contextmanager

import pytest

from taglens.plans import uploads, uploads_sql
from taglens.plans.network import compare_networks
from taglens.sources.store import BATCH_PREFIX, Store
from taglens.sources.tables import read_table
from tests.comparing import assert_same_rows, run_sql
from tests.helpers import rows_of


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopped_at_second_batch():
    original_write = Store.write

    def write_or_fail(store, name, *args, **kwargs):
        if name == f"{BATCH_PREFIX}000001":
            raise SimulatedCrash
        return original_write(store, name, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Store, "write", write_or_fail)
        yield


def one_third_of_total_bytes(spark, data_dir, table_name):
    return (
        read_table(spark, data_dir, table_name)
        .selectExpr("sum(n_bytes) DIV 3")
        .first()[0]
    )


def test_resumed_index_writes_only_remaining_pairs(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    out_dir = str(tmp_path)
    batch_bytes = one_third_of_total_bytes(spark, data_dir, "image_files")
    with stopped_at_second_batch():
        uploads.photo_index(spark, data_dir, out_dir, bytes_per_batch=batch_bytes)
    assert Store(spark, out_dir).find("index") is None
    # Use dummy bytes to simulate partial output from a killed write.
    (tmp_path / "index/batch=000001").mkdir()
    (tmp_path / "index/batch=000001/part-0.parquet").write_bytes(b"PAR1 cut off")

    expected = run_sql(data_dir, uploads_sql.PHOTO_INDEX)
    assert_same_rows(uploads.photo_index(spark, data_dir, out_dir), expected)
    assert (
        0
        < spark.read.parquet(f"{out_dir}/index/batch=000001.retry-1").count()
        < expected.num_rows
    )
    assert Store(spark, out_dir).read("index").count() == expected.num_rows


def test_resumed_comparison_scores_each_image_once(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    out_dir = str(tmp_path)
    batch_bytes = one_third_of_total_bytes(spark, data_dir, "jpeg_files")
    with stopped_at_second_batch():
        compare_networks(spark, data_dir, out_dir, bytes_per_batch=batch_bytes)
    resumed = compare_networks(spark, data_dir, out_dir)
    expected = compare_networks(spark, data_dir)
    columns = "path", "old_class", "new_class"
    assert rows_of(resumed, *columns) == rows_of(expected, *columns)
    partitioned_df = spark.read.parquet(f"{out_dir}/comparison")
    assert rows_of(partitioned_df.select("batch").distinct()) == [(0,), (1,)]


def test_table_with_no_batches_is_complete_and_empty(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    assert store.resume_by_batch(
        "empty", lambda existing_df: [], "path string"
    ).isEmpty()
    assert store.read("empty").columns == ["path"]
    assert store.resume_by_batch("empty", pytest.fail, "path string").isEmpty()
