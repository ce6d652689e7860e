"""Test per-task memory use when iterating over cached blocks."""

import numpy as np
import pyarrow as pa

from taglens.models import blocks


def test_each_arrow_batch_contains_one_block(spark, monkeypatch):
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 25_000)
    df = spark.range(125_000, numPartitions=1).selectExpr(
        "id AS ticket",
        "id % 3 AS class_id",
        "0.5D AS score",
        "array(0, 1, 2) AS tag_ids",
    )

    def get_batch_sizes(batches):
        return (pa.record_batch({"n": [batch.num_rows]}) for batch in batches)

    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    with blocks.cached_blocks(df, 3) as blocks_df:
        assert [
            row.n for row in blocks_df.mapInArrow(get_batch_sizes, "n long").collect()
        ] == [1] * 5
    assert spark.conf.get(config_key) == original_value


def test_unpack_blocks_is_zero_copy():
    rows = pa.record_batch(
        [[7, 8], [1, 2], [0.5, 0.25], [[0, 2], [2]]], list(blocks.COLUMNS)
    )
    block = blocks.Block.index(rows, 3)
    batch = pa.record_batch(
        {name: [getattr(block, name).tobytes()] for name in blocks.ARRAY_TYPES}
    )
    (unpacked,) = blocks.unpack_blocks(iter([batch]))
    for name in blocks.ARRAY_TYPES:
        array = getattr(unpacked, name)
        buffer = np.frombuffer(batch[name].buffers()[-1], np.uint8)
        assert np.array_equal(array, getattr(block, name)) and np.shares_memory(
            array, buffer
        )
