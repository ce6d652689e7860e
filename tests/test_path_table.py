"""File-level compaction preserves every version and writes in proportion to the changed data."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from taglens.incremental.file_table import FileTable
from taglens.operators.changes import as_initial_versions
from taglens.plans.maintenance import compact_file_table
from taglens.sources import path_table
from taglens.sources.path_table import FILE_BYTES, PathTable, select_files_to_compact
from taglens.sources.store import Store
from tests.helpers import rows_of
from tests.odd_tables import at

IMAGE_BYTES = 100_000


def total_parquet_bytes(directory: Path) -> int:
    return sum(path.stat().st_size for path in directory.rglob("*.parquet"))


def test_compaction_selects_only_half_stale_files_and_accumulated_small_files():
    sizes = {"sound": (FILE_BYTES, 9), "half": (FILE_BYTES, FILE_BYTES), "dead": (0, 5)}
    sizes |= {f"large{n}": (FILE_BYTES, 0) for n in range(9)}
    sizes |= {f"few{n}": (5_000, 0) for n in range(7)}
    tiny_files = {f"tiny{n}": (100 + n, 0) for n in range(8)}
    assert select_files_to_compact(sizes | tiny_files) == {"half", "dead", *tiny_files}


def test_write_amplification_is_bounded(
    spark, tmp_path, monkeypatch, no_broadcasts, shuffled_types
):
    monkeypatch.setattr(path_table, "FILE_BYTES", 30 * IMAGE_BYTES)
    rng = random.Random(1)
    table = FileTable(Store(spark, str(tmp_path)))
    expected = {}

    def write_images(image_ids, hour):
        files = {f"im{n}.jpg": rng.randbytes(IMAGE_BYTES) for n in image_ids}
        expected.update(files)
        data = {
            "path": [*files],
            "modified_at": [at(hour)] * len(files),
            "content": files.values(),
        }
        table._write(
            as_initial_versions(spark.createDataFrame(pa.table(data)).coalesce(8))
        )

    write_images(range(300), 0)
    initial_bytes = total_parquet_bytes(tmp_path)
    initial_files = set(table.read().inputFiles())
    for hour in range(1, 37):
        write_images([7 * (hour % 25)], hour)
    assert any(tmp_path.glob("files/*-manifest"))
    obsolete_files = compact_file_table(spark, str(tmp_path)).collect()
    assert total_parquet_bytes(tmp_path) - initial_bytes < 2.2 * 36 * IMAGE_BYTES
    assert not [column for column in shuffled_types if "content:" in column]

    active_files = set(table.file_set(36).stored.inputFiles())
    assert initial_files < active_files and len(active_files) <= len(initial_files) + 5
    assert len(obsolete_files) == 32
    for row in obsolete_files:
        (tmp_path / row.path).unlink()
    assert dict(rows_of(table.read(), "path", "content")) == expected


def test_compaction_preserves_versions_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(path_table, "FILES_PER_MERGE", 2)
    store, snapshots, state = Store(spark, str(tmp_path)), [], {}
    table = PathTable(store, "path string, n bigint", lambda: col("n"), compact_every=2)
    assert table.latest_version() == -1 and table.read().isEmpty()
    original_write = store.write

    def write_or_fail(name, df):
        if name == "00000002-manifest":
            raise InterruptedError
        return original_write(name, df)

    monkeypatch.setattr(store, "write", write_or_fail)
    updates = [
        {"a": 5, "b": 1},
        {"a": 2},
        {"c": 1},
        {"b": 7},
        {},
        {"c": 4, "d": 0},
        {"a": 6},
    ]
    for version, update in enumerate(updates):
        update_df = spark.createDataFrame([*update.items()], table.schema).coalesce(1)
        if version == 2:
            with pytest.raises(InterruptedError):
                table.update(update_df, version)
        table.update(update_df, version)
        state |= {path: max(n, state.get(path, n)) for path, n in update.items()}
        snapshots.append(sorted(state.items()))
    assert len([*tmp_path.glob("*-manifest")]) == 2
    assert [
        rows_of(table.read(version)) for version in range(len(updates))
    ] == snapshots
