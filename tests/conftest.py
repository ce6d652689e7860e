import os
import sys
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrameWriter

from taglens.session import build_session
from taglens.sources import scratch
from tests.helpers import shuffled_columns
from tests.odd_tables import make_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.guarantees")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    cloudpickle.register_pickle_by_value(sys.modules["tests"])
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.log.level": "ERROR",
            # Small inputs don't need large memory pages, and the tests run many plans twice.
            "spark.buffer.pageSize": "2m",
            "spark.sql.codegen.cache.maxEntries": "5000",
            # Results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Tokyo",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session", params=["odd", "sf0.01"])
def data_dir(request):
    """Parametrize tests over the handwritten edge-case tables and the generated tables."""
    if request.param == "odd":
        return request.getfixturevalue("odd_dir")
    return str(request.getfixturevalue("data_root") / request.param)


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings for the duration of a test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(configure, monkeypatch):
    """Disable size-based broadcast joins so queries are planned as if every table were large."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(scratch, "SMALL_ROWS", 0)


@pytest.fixture
def watch_writes(monkeypatch):
    """Spy on subsequent Parquet writes, collecting a callback's results for each DataFrame."""

    def install_spy(inspect_df):
        captured = []
        original_write = DataFrameWriter.parquet

        def inspect_and_write(writer, *args):
            captured.extend(inspect_df(writer._df))
            original_write(writer, *args)

        monkeypatch.setattr(DataFrameWriter, "parquet", inspect_and_write)
        return captured

    return install_spy


@pytest.fixture
def shuffled_types(watch_writes):
    """Collect `name:type` for every column shuffled while computing a written table."""
    return watch_writes(shuffled_columns)
