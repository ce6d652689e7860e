"""Test stream recovery: stop after the initial input, replay the last micro-batch and resume."""

from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest

from taglens.plans import streams
from taglens.sources import part_log
from taglens.sources.store import Store
from taglens.streaming import monitors
from tests.helpers import get_initial_plan, rows_of
from tests.odd_tables import make_arrow_table, at, make_file_rows, make_fake_jpeg


@pytest.fixture
def quarantine(spark, tmp_path):
    store = Store(spark, str(tmp_path / "out/quarantine"))
    return lambda schema: part_log.PartLog(store, schema).read()


@pytest.fixture
def run_with_a_crash(spark, tmp_path, configure, monkeypatch):
    """Run a job on each table's (first batch, second batch), simulating a crash in between."""
    configure("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr(part_log, "PARTS_PER_MERGE", 2)

    def run(job, **batches_by_table):
        for batch_id in range(2):
            for name, batches in batches_by_table.items():
                landing_dir = tmp_path / f"{name}.parquet"
                landing_dir.mkdir(exist_ok=True)
                pq.write_table(
                    make_arrow_table(name, batches[batch_id]),
                    landing_dir / f"delivery-{batch_id}",
                )
            # Simulate a crash between writing a batch and committing it to the checkpoint.
            for commit_file in tmp_path.glob("out/checkpoint/commits/*"):
                commit_file.unlink()
            result_df = job(spark, str(tmp_path), str(tmp_path / "out"))
        return result_df

    return run


def test_vocabulary(run_with_a_crash):
    batch1 = [
        ("tags1.txt", at(5), 0, b"sky\nsky\nsea"),
        ("notes.txt", at(0), 0, b"sea"),
    ]
    batch2 = [("tags2.txt", at(1), 0, b"red\r\nsky\r\n")]
    result_df = run_with_a_crash(
        partial(streams.follow_vocabulary, vocab_size=2), tag_files=(batch1, batch2)
    )
    rows = sorted(tuple(row.values()) for row in result_df.toArrow().to_pylist())
    assert rows == [(0, "sky", 3, 2, at(1), at(5)), (1, "red", 1, 1, at(1), at(1))]


def test_classification(run_with_a_crash, quarantine):
    # Each class has probability 1 for an image that contains its class ID as a byte.
    weights = [(n, 0.0, [1e4 * (byte == n) for byte in range(256)]) for n in range(2)]
    class_map = [(1, "  target_class: 1"), (2, '  target_class_string: "n1"')]
    batch1 = make_file_rows({"im1.jpg": make_fake_jpeg(b"\x01"), "im2.jpg": b"broken"})
    batch2 = make_file_rows({"im3.jpg": make_fake_jpeg(b"\x00"), "stray.jpg": b""})
    result_df = run_with_a_crash(
        partial(streams.classify_arrivals, k=1),
        image_files=(batch1, batch2),
        model_weights=(weights, []),
        synset_lines=([(1, "n1\tone")], []),
        class_map_lines=(class_map, []),
    )
    assert rows_of(result_df) == [
        ("im1.jpg", 1, "1", 1, 1.0, "one"),
        ("im3.jpg", 1, "3", 0, 1.0, ""),
    ]
    assert rows_of(quarantine("path string")) == [("im2.jpg",)]


def test_unmatched_files_persist_across_restart_without_duplicates(
    spark, tmp_path, run_with_a_crash
):
    image_rows = make_file_rows(
        dict.fromkeys(["im1.jpg", "im3.jpg", "im2.jpg", "b/im3.jpg"], b"")
    )
    images = image_rows[:2], image_rows[2:]
    tags = make_file_rows({"tags2.txt": b"a", "tags3.txt": b""}), [
        ("tags1.txt", at(-1), 0, b"a\nb")
    ]
    result_df = run_with_a_crash(
        streams.pair_arrivals, image_files=images, tag_files=tags
    )
    assert rows_of(result_df, "image_path", "tag_path", "lag_seconds", "n_tags") == [
        ("b/im3.jpg", "tags3.txt", 0, 0),
        ("im1.jpg", "tags1.txt", -3600, 2),
        ("im2.jpg", "tags2.txt", 0, 1),
        ("im3.jpg", "tags3.txt", 0, 0),
    ]
    arrivals_log = part_log.PartLog(
        Store(spark, str(tmp_path / "out/arrivals")), "path string"
    )
    assert arrivals_log.read().count() == 7


def test_file_changes(run_with_a_crash, quarantine):
    batch1 = [(2, "a", "delete", at(2), None), (3, "b", "touch", at(1), None)]
    batch2 = [*batch1, (1, "a", "put", at(1), b"late"), (4, "c", "put", at(1), b"")]
    result_df = run_with_a_crash(streams.follow_changes, file_changes=(batch1, batch2))
    states = rows_of(result_df, "path", "change_id", "is_deleted", "n_changes")
    assert states == [("a", 2, True, 2), ("c", 4, False, 1)]
    assert rows_of(quarantine("change_id bigint")) == [(3,)]


def test_class_support(run_with_a_crash):
    batch1 = [(1, 7, 0.5, at(3)), (2, 7, 1.0, at(3)), (3, 7, None, at(3))]
    batch2 = [*batch1, (4, 7, 0.25, at(1)), (5, 7, 0.5, None)]
    result_df = run_with_a_crash(
        partial(streams.follow_class_support, min_support=2),
        photo_scores=(batch1, batch2),
    )
    assert rows_of(result_df) == [
        (7, date(2024, 12, 31), 1, 0.25, 1, False),
        (7, date(2025, 1, 1), 2, 0.75, 3, True),
    ]


def test_tags_by_class_does_not_shuffle_static_tags(
    run_with_a_crash, no_broadcasts, watch_writes, monkeypatch
):
    monkeypatch.setattr(monitors, "PREDICTIONS_PER_RANGE", 1)
    plans = watch_writes(lambda df: [get_initial_plan(df)])
    tag_rows = [
        (1, 0, "sky", None),
        (1, 0, "sky", None),
        (2, 0, "sky", None),
        (2, 1, "sky", None),
    ]
    batch1 = [(1, 7, 1.0, None), (1, 8, 0.9, None)]
    batch2 = [
        *batch1,
        (2, 7, 0.625, None),
        (2, 8, 0.5, None),
        (-4, 7, 0.9, None),
        (9, 7, 0.9, None),
    ]
    result_df = run_with_a_crash(
        streams.follow_tags_by_class,
        photo_tags=(tag_rows, []),
        photo_scores=(batch1, batch2),
    )
    assert rows_of(result_df) == [(7, 0, "sky", 3, 0.75, 3)]
    join_plans = [
        plan for plan in plans if "struct<photo_id:bigint,tag_id:int,n:bigint>" in plan
    ]
    assert len(join_plans) > 2
    assert not [plan for plan in join_plans if "hashpartitioning(photo_id" in plan]


def test_model_quality_does_not_deduplicate_rows(run_with_a_crash):
    batch1 = [(7, 1.0, None, 1.0, at(1)), (7, 1.0, None, 0.0, None)]
    batch2 = [*batch1, (7, 0.0, None, 0.0, at(1)), (7, 0.0, None, 1.0, at(3))]
    result_df = run_with_a_crash(
        streams.follow_model_quality, scored_labels=(batch1, batch2)
    )
    assert rows_of(result_df) == [
        (7, date(2024, 12, 1), 2, 0, 0, 1, 1.0),
        (7, date(2025, 1, 1), 0, 0, 1, 0, None),
    ]
