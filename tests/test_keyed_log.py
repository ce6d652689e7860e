"""KeyedLog lookups return all rows for the requested keys and skip files that cannot match."""

import pytest

from taglens.sources import hadoop, keyed_log, part_log
from taglens.sources.scratch import new_scratch_path
from taglens.sources.store import Store
from tests.helpers import rows_of

SCHEMA = "item_id string, n bigint"


@pytest.fixture
def log(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(part_log, "PARTS_PER_MERGE", 4)
    monkeypatch.setattr(keyed_log, "ROWS_PER_FILE", 25)
    store = Store(spark, str(tmp_path))
    return keyed_log.KeyedLog(
        store.child("rows"), SCHEMA, "item_id", store.child("ranges")
    )


def keys(spark, *item_ids):
    return spark.createDataFrame([(item_id,) for item_id in item_ids], "item_id string")


def test_lookup_reads_one_file_per_key_when_appended_in_key_order(spark, log):
    for part_number in range(5):
        df = spark.range(100 * part_number, 100 * part_number + 100, numPartitions=2)
        log.append(df.selectExpr("string(id) AS item_id", "id AS n"), part_number)
    result = log.read_for(keys(spark, "7", "7", "250", "499", "500", "10000"), last=4)
    assert {7, 250, 499} <= {n for (n,) in rows_of(result, "n")}
    assert len(result.inputFiles()) == 3
    assert len(log.read().inputFiles()) >= 20
    assert not log.read_for(keys(spark, "499"), last=3).inputFiles()


def test_lookup_returns_all_rows_for_edge_case_and_skewed_keys(spark, log):
    item_ids = ["", "3", "03", "é", "🙂", "z" * 300, *["hot"] * 60]
    parts = [
        [(key, 100 * part + n) for n, key in enumerate(item_ids)] for part in range(3)
    ]
    for part_number, rows in enumerate([[], *parts]):
        log.append(spark.createDataFrame(rows, SCHEMA).coalesce(1), part_number)
    lookup_keys = ("", "03", "🙂", "hot")
    actual = rows_of(log.read_for(keys(spark, *lookup_keys), last=3))
    expected = sorted(row for rows in parts for row in rows if row[0] in lookup_keys)
    assert [row for row in actual if row[0] in lookup_keys] == expected
    assert log.read_for(keys(spark), last=0).isEmpty()
    assert log.read_for(keys(spark, "3"), last=-1).isEmpty()


def test_lookup_leaves_no_files_in_scratch_dir(spark, log):
    log.append(spark.createDataFrame([("1", 1)], SCHEMA), 0)
    scratch_dir = new_scratch_path(spark).rpartition("/")[0]
    names_before = hadoop.list_names(spark, scratch_dir)
    assert rows_of(log.read_for(keys(spark, "1"), last=0)) == [("1", 1)]
    assert hadoop.list_names(spark, scratch_dir) == names_before
