"""ONNX inference tests on real JPEGs, using a minimal test network and the two stored networks."""

from collections import defaultdict
from itertools import product

import numpy as np
import onnxruntime
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, struct, substring

from taglens.functions.pixels import PIXELS_TYPE, decode_jpeg
from taglens.incremental import backlog
from taglens.models.onnx_network import OnnxNetwork, resize
from taglens.operators import neighbours
from taglens.operators.classification import classify
from taglens.operators.uploads import keyed_images, keyed_tag_files
from taglens.plans import network, uploads_sql
from taglens.plans.shared_sql import IS_VALID_JPEG, files_with_item_ids_sql
from taglens.sources.store import Store
from taglens.sources.tables import read_table
from tests.comparing import run_sql
from tests.helpers import rows_of
from tests.odd_tables import make_file_rows, make_fake_jpeg, write_files, write_tables
from tests.pictures import make_single_op_model, make_solid_color_jpeg

RGB = np.ones(3, np.float32)


def test_resize_averages_when_downsampling_and_repeats_when_upsampling():
    pixels = np.array([[0, 10, 20, 50]], np.uint8)[:, :, None]
    assert resize(pixels, 2)[:, :, 0].tolist() == [[5, 35], [5, 35]]


def test_decode_jpeg_returns_rgb_order_and_preserves_greyscale(spark):
    files = [
        make_solid_color_jpeg(spark, [200, 100, 20], 3, 2),
        make_solid_color_jpeg(spark, [77], 1, 1),
    ]
    files += [make_fake_jpeg(b""), None]
    images = spark.createDataFrame(pa.table({"content": files}))
    colour, grey, *invalid = (
        row[0] for row in images.select(decode_jpeg("content")).collect()
    )
    assert (colour.height, colour.width) == (2, 3)
    assert list(colour.samples) == pytest.approx([200, 100, 20] * 6, abs=2)
    assert (grey, invalid) == ((1, 1, bytes([77])), [None, None])


def test_network_supports_raw_bytes_and_custom_decoder(spark):
    images = spark.createDataFrame(pa.table({"content": [make_fake_jpeg(b"\x07")]}))
    raw_bytes_model = OnnxNetwork(
        make_single_op_model(b"Identity", element_type=2), "x", "y", "JPEG"
    )
    assert classify(images, raw_bytes_model, k=5).first().top[-1] == (7, 2)

    def decode_single_pixel(content):
        return struct(lit(1), lit(1), substring(content, 1, 3)).cast(PIXELS_TYPE)

    custom_decoder_model = OnnxNetwork(
        make_single_op_model(), decoder=decode_single_pixel
    )
    assert classify(images, custom_decoder_model).first().top == [
        (0xFF, 0),
        (0xD8, 1),
        (7, 2),
    ]


def test_resumed_directory_study_processes_every_tagged_image(
    spark, tmp_path, monkeypatch
):
    red_jpeg = make_solid_color_jpeg(spark, [255, 0, 0], 40, 30)
    # The last four images are intentionally corrupt.
    images = {
        "im1.jpg": red_jpeg,
        "a b+c/im2.jpg": make_solid_color_jpeg(spark, [0, 0, 255], 300, 9),
        "_new/im3.jpg": red_jpeg,
        "untagged/im9.jpg": red_jpeg,
        "im4.jpg": b"",
        "im5.jpg": red_jpeg[:-9],
        "im6.jpg": b"text",
        "im7.jpg": make_fake_jpeg(b"junk"),
    }
    tags = {f"tags{n}.txt": b"sky\nsea" for n in range(1, 8)}
    root = write_tables(tmp_path / "my photos")
    out_dir = str(tmp_path / "out")
    write_files(tmp_path / "my photos", make_file_rows(images | tags))
    (tmp_path / "colours.onnx").write_bytes(make_single_op_model())
    options = {"image_pattern": "**/im*.jpg", "tag_pattern": "tags*", "std": (255,) * 3}
    options |= {"top_k": 1, "targets": [0], "network": f"{tmp_path}/colours.onnx"}
    scored_paths = []

    def classify_with_one_failure(batch, *args):
        if scored_paths and "stop" not in scored_paths:
            scored_paths.append("stop")
            raise InterruptedError
        scored_paths.extend(row.path for row in batch.collect())
        return classify(batch, *args)

    monkeypatch.setattr(backlog, "classify", classify_with_one_failure)
    with pytest.raises(InterruptedError):
        network.network_study_run(
            spark, root, out_dir, bytes_per_batch=1_000, **options
        )
    by_class = network.network_study_run(spark, root, out_dir, **options)

    assert sorted(scored_paths) == sorted({*images, "stop"} - {"untagged/im9.jpg"})
    store = Store(spark, out_dir)
    top_classes = [("_new/im3.jpg", 0), ("a b+c/im2.jpg", 2), ("im1.jpg", 0)]
    assert rows_of(store.read("predictions"), "image_path", "class_id") == top_classes
    problems = [
        ("4", "empty"),
        ("5", "bad_end"),
        ("6", "bad_start"),
        ("7", "undecodable"),
    ]
    assert rows_of(store.read("quarantine"), "item_id", "problem") == problems
    totals = rows_of(
        by_class, "class_id", "n_predictions", "n_class_entries", "n_tag_entries"
    )
    assert totals == [(0, 2, 4, 4), (2, 1, 2, 2)]
    assert rows_of(
        store.read("report"), "class_id", "n_observations", "n_positive"
    ) == [(0, 3, 2)]


@pytest.fixture(scope="module")
def true_scores(spark, data_root):
    """Compute reference scores by running both networks directly on each valid generated image."""
    data_dir = str(data_root / "sf0.01")
    valid_paths = run_sql(
        data_dir,
        f"FROM ({files_with_item_ids_sql('jpeg_files', 'im', '.jpg')}) WHERE {IS_VALID_JPEG}",
    )["path"]
    images = keyed_images(read_table(spark, data_dir, "jpeg_files"))
    decoded_images = dict(images.select("path", decode_jpeg("content")).collect())
    scores = {path: [] for path in valid_paths.to_pylist() if decoded_images[path]}
    for row in (
        pq.read_table(f"{data_dir}/networks.parquet").sort_by("network_id").to_pylist()
    ):
        session = onnxruntime.InferenceSession(row["content"])
        for path in scores:
            height, width, samples = decoded_images[path]
            pixels = np.frombuffer(samples, np.uint8).reshape(1, height, width, -1)
            inputs = {
                row["input_name"]: np.einsum(f"NHWC->{row['layout']}", pixels * RGB)
            }
            scores[path].append(session.run([row["output_name"]], inputs)[0].ravel())
    return scores


def test_network_comparison_matches_reference(
    spark, data_root, tmp_path, true_scores, shuffled_types
):
    data_dir = str(data_root / "sf0.01")
    comparison = network.compare_networks(spark, data_dir, str(tmp_path)).collect()
    assert not shuffled_types
    assert sorted(row.path for row in comparison) == sorted(true_scores)
    for row in comparison:
        old, new = true_scores[row.path]
        expected = (
            old.argmax(),
            old.max(),
            new.argmax(),
            new.max(),
            np.abs(old - new).sum() / 2,
        )
        assert (*row[2:6], row.shift) == pytest.approx(expected, rel=1e-3)
        assert row.is_changed == (row.old_class != row.new_class)
    n_images = keyed_images(read_table(spark, data_dir, "jpeg_files")).count()
    assert Store(spark, str(tmp_path)).read("quarantine").count() == n_images - len(
        comparison
    )


def test_jpeg_study_matches_reference(
    spark, data_root, true_scores, shuffled_types, no_broadcasts
):
    data_dir = str(data_root / "sf0.01")
    result = network.network_study_run(spark, data_dir)
    assert not [column for column in shuffled_types if column.startswith("content:")]
    top_classes = [
        {"path": path, "class_id": int(class_id), "score": float(scores[class_id])}
        for path, (scores, _) in true_scores.items()
        for class_id in np.argsort(scores, kind="stable")[-5:]
    ]
    totals_sql = f"""
        WITH image_files AS (FROM jpeg_files), {uploads_sql.UPLOADS}
        SELECT class_id, count(*), sum(if(score > 0.5, len(tag_ids), 0))::BIGINT
        FROM photos JOIN best ON path = image_path WHERE len(tag_ids) > 0
        GROUP BY ALL ORDER BY ALL"""
    expected = zip(
        *run_sql(data_dir, totals_sql, best=pa.Table.from_pylist(top_classes))
        .to_pydict()
        .values()
    )
    actual = rows_of(
        result, "class_id", "n_predictions", "is_frequent", "n_class_entries"
    )
    assert actual == [
        (class_id, n, n > 3, entries * (entries > 1))
        for class_id, n, entries in expected
    ]
    test_counts = rows_of(
        result.filter("tp IS NOT NULL").selectExpr("class_id", "tp + fp + fn + tn")
    )
    expected_test_count = pytest.approx(0.3 * sum(row[1] for row in actual), rel=0.15)
    assert test_counts == [(330, expected_test_count), (364, expected_test_count)]


def test_look_alike_photos_returns_nearest_neighbours(
    spark, data_root, tmp_path, monkeypatch
):
    monkeypatch.setattr(neighbours, "CELL_SIZE", 40)
    data_dir = str(data_root / "sf0.01")
    images = keyed_images(read_table(spark, data_dir, "jpeg_files"))
    images = images.withColumn("pixels", decode_jpeg("content")).collect()
    (row,) = (
        pq.read_table(f"{data_dir}/networks.parquet")
        .sort_by("network_id")[:1]
        .to_pylist()
    )
    session = onnxruntime.InferenceSession(row["content"])
    features = {}
    for image in images:
        if (
            image.content == make_fake_jpeg(image.content[2:-2])
            and b"\xff\xc0" in image.content
        ):
            height, width, samples = image.pixels
            pixels = (
                np.frombuffer(samples, np.uint8).reshape(1, height, width, -1) * RGB
            )
            features[image.path] = session.run(["pool:0"], {row["input_name"]: pixels})[
                0
            ][0]
    tags = defaultdict(set)
    item_ids = {image.path: image.item_id for image in images}
    for tag_file in keyed_tag_files(read_table(spark, data_dir, "tag_files")).collect():
        tags[tag_file.item_id].update(tag_file.content.splitlines())

    actual = rows_of(network.look_alike_photos(spark, data_dir, str(tmp_path)))
    assert [row[:2] for row in actual] == sorted(product(features, range(1, 6)))
    matrix, n_hits = np.array([*features.values()]), 0
    for path, _, other, distance, n_shared in actual:
        assert distance == pytest.approx(
            np.linalg.norm(features[path] - features[other]), abs=1e-4
        )
        assert path != other and n_shared == len(
            tags[item_ids[path]] & tags[item_ids[other]]
        )
        n_hits += (
            distance
            <= np.sort(np.linalg.norm(matrix - features[path], axis=1))[5] + 1e-4
        )
    assert n_hits >= 0.95 * len(actual) and any(row[4] for row in actual)
    quarantined = rows_of(Store(spark, str(tmp_path)).read("quarantine"), "path")
    assert quarantined == sorted((path,) for path in item_ids.keys() - features.keys())
