"""Test column expressions and executor-side helpers against plain Python equivalents."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, transform

from taglens.functions.batches import rebatch, top_k_columns, top_k_positive
from taglens.functions.draws import Holdout, ticket
from taglens.functions.files import parse_item_id, file_kind, image_validation_error
from taglens.functions.text import decode_latin1, raw_bytes, decode_utf8, split_lines
from taglens.models.byte_model import ByteModel
from taglens.operators.classification import top_k_from_vector

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)

# Synthetic bytes: line terminators, bytes mistakable for them, and valid and invalid UTF-8 fragments.
edge_case_bytes = st.lists(
    st.sampled_from(b"a\r\n\x0c\x00\x85\x80\xa0\xbf\xc2\xe0\xed\xf0\xf4\xff"),
    max_size=9,
).map(bytes)


def evaluate(spark, values, arrow_type, expression):
    df = spark.createDataFrame(pa.table({"x": pa.array(values, arrow_type)}))
    return df.select(expression).toArrow().column(0).to_pylist()


@few_examples
@given(st.lists(edge_case_bytes, min_size=60))
def test_split_lines_matches_python_splitlines(spark, contents):
    lines = transform(split_lines(decode_latin1("x")), raw_bytes)
    assert evaluate(spark, contents, pa.binary(), lines) == [
        content.splitlines() for content in contents
    ]


@few_examples
@given(st.lists(edge_case_bytes, min_size=60))
def test_decode_utf8_replaces_invalid_bytes_like_python(spark, tags):
    expected = [tag.decode(errors="replace") for tag in tags]
    assert evaluate(spark, tags, pa.binary(), decode_utf8("x")) == expected


@few_examples
@given(
    st.lists(
        st.lists(st.sampled_from([None, 0.0, 0.1, 0.5, 1.0]), max_size=9), min_size=40
    ),
    st.integers(1, 6),
)
def test_top_k_from_vector_matches_full_sort(spark, vectors, k):
    results = evaluate(
        spark, vectors, pa.list_(pa.float64()), top_k_from_vector("x", k)
    )
    for vector, top_k in zip(vectors, results):
        entries = sorted(
            (score, i) for i, score in enumerate(vector) if score is not None
        )
        assert [(entry["score"], entry["class_id"]) for entry in top_k] == entries[
            ::-1
        ][:k]


def test_parses_file_kind_and_item_id(spark):
    expected = {
        "a/im10.jpg": ["image", "10"],
        "a.b/tags03.v2.txt": ["tags", "03"],
        "im.jpg": ["image", ""],
        "image.x.jpg": ["image", "age"],
        "a/IM1.JPG": ["other", None],
        "a/im1.jpg.tmp": ["other", None],
        "im1/x.jpg": ["other", None],
        "a/im1.jpg\n": ["other", None],
    }
    kind_and_id = array(file_kind("x"), parse_item_id("x"))
    assert evaluate(spark, list(expected), pa.string(), kind_and_id) == list(
        expected.values()
    )


def test_image_validation_errors(spark):
    contents = [b"", b"\xff", b"\xff\xd8", b"\xff\xd9", b"\xff\xd8\xff\xd9"]
    errors = evaluate(spark, contents, pa.binary(), image_validation_error("x"))
    assert errors == ["empty", "bad_start", "bad_end", "bad_start", None]


def test_holdout_split_matches_between_spark_and_numpy(spark):
    holdouts = [
        Holdout.random(0.7, 330),
        Holdout.random(0),
        Holdout(),
        *Holdout.folds(3),
    ]
    split_keys_df = spark.range(5000).select(ticket("id", seed=1).alias("ticket"))
    is_test_cols = (
        holdout.is_test().alias(str(i)) for i, holdout in enumerate(holdouts)
    )
    split_keys, *spark_masks = (
        split_keys_df.select("ticket", *is_test_cols).toArrow().columns
    )
    numpy_masks = [
        holdout.test_mask(split_keys.to_numpy().astype(np.uint32))
        for holdout in holdouts
    ]
    assert np.array_equal(spark_masks, numpy_masks)
    assert np.mean(numpy_masks, axis=1) == pytest.approx(
        [0.3, 1, 0, 1 / 3, 1 / 3, 1 / 3], abs=0.025
    )
    assert (np.sum(numpy_masks[3:], axis=0) == 1).all()


def test_rebatch_preserves_all_rows():
    batches = [pa.record_batch({"x": np.arange(n)}) for n in (3, 0, 11, 1, 2)]
    result = list(rebatch(batches, 4))
    assert [batch.num_rows for batch in result] == [4, 4, 4, 4, 1]
    assert pa.concat_batches(result) == pa.concat_batches(batches)


def test_top_k_breaks_ties_by_lowest_column_index():
    matrix = np.array([[0.5, 0.5 + 1e-13, 0.0, 0.9], [0.0, 0.0, 1e-15, 0.0]])
    assert top_k_columns(matrix, 3).tolist() == [[3, 1, 0], [2, 0, 1]]
    rows, ranks, columns = top_k_positive(matrix, 3, decimals=9)
    assert list(zip(rows, ranks, columns)) == [
        (0, 0, 3),
        (0, 1, 0),
        (0, 2, 1),
        (1, 0, 2),
    ]


def test_image_scores_are_independent_of_batching():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(101, 256))
    biases = rng.normal(size=101)
    score_batch = ByteModel(np.arange(101), biases, weights).load()
    images = [rng.bytes(size) for size in rng.integers(1, 5000, 37)]
    batch_scores = score_batch(pa.array(images))
    assert np.array_equal(
        batch_scores, [score_batch(pa.array([image]))[0] for image in images]
    )
    exp_logits = np.exp(biases + weights[:, list(images[0])].mean(axis=1))
    assert batch_scores[0] == pytest.approx(exp_logits / exp_logits.sum(), rel=1e-12)
