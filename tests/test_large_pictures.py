"""Tests for region-based image decoding, invalid JPEG headers and fixed-batch-size networks."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from taglens.functions import pixels
from taglens.functions.pixels import JpegBandDecoder, decode_jpeg
from taglens.models.onnx_network import OnnxNetwork, resize
from taglens.operators.classification import classify, compare_models, score_vectors
from taglens.plans import network
from taglens.sources.store import Store
from tests.helpers import rows_of
from tests.odd_tables import make_file_rows, write_tables
from tests.pictures import (
    falsify_jpeg_dimensions,
    encode_pixels_as_jpeg,
    make_single_op_model,
    make_solid_color_jpeg,
    make_two_tone_jpeg,
)


def make_images_df(spark, *contents):
    table = pa.table({"number": range(len(contents)), "content": contents})
    return spark.createDataFrame(table).coalesce(1)


def decode_full_image(images):
    height, width, samples = images.select(decode_jpeg("content")).first()[0]
    return np.frombuffer(samples, np.uint8).reshape(height, width, -1)


@pytest.fixture(params=[1, 3], ids=["grey", "colour"])
def noise(spark, request, monkeypatch):
    """Return a random-noise JPEG, 37 pixels wide and 53 high, that decodes in two-row bands."""
    monkeypatch.setattr(pixels, "BAND_BYTES", 250)
    return encode_pixels_as_jpeg(
        spark, np.random.default_rng(0).integers(0, 256, (53, 37, request.param))
    )


@pytest.mark.parametrize("layout", ["NHWC", "NCHW"])
def test_network_input_from_regions_matches_full_decode(spark, noise, layout):
    images = make_images_df(spark, noise)
    full_image = decode_full_image(images) * np.ones(3)
    identity = OnnxNetwork(
        make_single_op_model(b"Identity"), layout=layout, region_bytes=900, batch_size=5
    )
    for model, expected in {
        identity: full_image,
        replace(identity, max_pixels=500): full_image[::3, ::3],
        replace(identity, side=8, max_pixels=500, mean=(1, 2, 3)): resize(full_image, 8)
        - (1, 2, 3),
    }.items():
        (row,) = score_vectors(images, model).collect()
        assert np.allclose(
            row.scores, np.einsum(f"HWC->{layout[1:]}", expected).ravel()
        )


def test_custom_colour_conversion_matches_decoder(spark, noise, monkeypatch):
    monkeypatch.setattr(pixels, "MAX_CONVERTED_PIXELS", 0)
    images = make_images_df(spark, noise)
    samples = b"".join(
        row.content.samples for row in JpegBandDecoder(900)(images, "content").collect()
    )
    assert (
        np.abs(np.array(list(samples)) - decode_full_image(images).ravel()).max() <= 1
    )


def test_invalid_header_is_quarantined_without_affecting_other_images(spark, noise):
    sizes = [(65_000, 65_000), (37, 90), (0, 0)]
    images = make_images_df(
        spark, noise, *(falsify_jpeg_dimensions(noise, *size) for size in sizes), noise
    )
    small, large = (
        OnnxNetwork(make_single_op_model(), region_bytes=n) for n in (900, 2**20)
    )
    expected = [
        (0, None),
        (1, "undecodable"),
        (2, "undecodable"),
        (3, "undecodable"),
        (4, None),
    ]
    classified = rows_of(classify(images, small), "number", "problem", "top")
    assert [row[:2] for row in classified] == expected and classified[0][
        2
    ] == classified[4][2]
    comparison = rows_of(
        compare_models(images, small, large), "number", "problem", "shift"
    )
    assert comparison == [(*row, None if row[1] else 0) for row in expected]


@pytest.mark.parametrize("n_pictures", [1, 4])
def test_supports_network_with_fixed_batch_size(spark, n_pictures):
    images = make_images_df(
        spark,
        *(make_solid_color_jpeg(spark, [20 * n], 2, 2 + n // 6) for n in range(7)),
    )
    model = OnnxNetwork(make_single_op_model(n_pictures=n_pictures))
    assert rows_of(score_vectors(images, model)) == [
        (n, [20 * n] * 3) for n in range(7)
    ]


def test_every_job_scores_108_megapixel_photo(spark, tmp_path):
    photo = make_two_tone_jpeg(12_000, 9_008)
    files = {
        "im1.jpg": photo,
        "im2.jpg": falsify_jpeg_dimensions(photo, 20_000, 20_000),
    }
    tags = make_file_rows({"tags1.txt": b"sky", "tags2.txt": b"sky"})
    data_dir = write_tables(
        tmp_path / "data", jpeg_files=make_file_rows(files), tag_files=tags
    )
    model = OnnxNetwork(make_single_op_model(b"GlobalMaxPool", n_pictures=1))
    out_dir = f"{tmp_path}/out"
    predictions = network.classify_with_pretrained_network(
        spark, data_dir, out_dir, model, targets=[0]
    )
    assert rows_of(predictions, "image_path", "score") == [("im1.jpg", 192)] * 3
    assert (
        network.network_study_run(spark, data_dir, out_dir, model, targets=[0]).count()
        == 3
    )
    quarantined = rows_of(
        Store(spark, out_dir).read("quarantine"), "image_path", "problem"
    )
    assert quarantined == [("im2.jpg", "undecodable")]
    downsampled = OnnxNetwork(make_single_op_model(), max_pixels=10_000)
    (comparison,) = network.compare_networks(
        spark, data_dir, old=model, new=downsampled
    ).collect()
    assert (comparison.old_score, comparison.new_score) == (
        192,
        pytest.approx(160, abs=1),
    )


def test_scores_image_exceeding_java_array_size_limit(spark):
    images = make_images_df(spark, make_two_tone_jpeg(48_000, 48_000, n_channels=1))
    (row,) = score_vectors(
        images, OnnxNetwork(make_single_op_model(), max_pixels=10_000)
    ).collect()
    assert row.scores == [160] * 3
