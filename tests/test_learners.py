"""Tests that evaluate models on held-out data."""

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import SparseVector
from pyspark.sql.functions import expr

from taglens.models import best_class, clusters, embeddings, tag_ranker
from taglens.operators.features import with_sparse_features
from taglens.plans.learners import tags_from_score_vectors
from taglens.plans.steps import vocabulary_ids
from tests.helpers import rows_of
from tests.odd_tables import make_edge_case_tables, write_tables


def test_features_are_sparse_vectors(spark):
    df = spark.sql("SELECT array(0, 2) AS tag_ids, 0.3D AS score")
    assert with_sparse_features(df, 4).first().features == SparseVector(
        4, [0, 2], [0.3, 0.3]
    )


def test_held_out_labels_do_not_leak_into_best_class_model(spark):
    photos = spark.range(400).selectExpr(
        "id AS photo_id",
        "array(0, int(1 + id % 4)) AS tag_ids",
        "100 * (id % 4) AS class_id",
    )
    baseline = best_class.predict_best_class(photos, 5)
    assert baseline.filter("predicted_class != best_class").isEmpty()
    corrupted = photos.join(baseline.select("photo_id", "is_test"), "photo_id").select(
        "photo_id", "tag_ids", expr("if(is_test, 999, class_id) AS class_id")
    )
    result = best_class.predict_best_class(corrupted, 5)
    assert rows_of(result.drop("best_class")) == rows_of(baseline.drop("best_class"))


def test_held_out_labels_do_not_leak_into_tag_ranker(spark, odd_dir, tmp_path):
    vocab_path = str(tmp_path / "vocabulary")
    vocabulary_ids(spark, odd_dir).write.parquet(vocab_path)
    baseline = tags_from_score_vectors(spark, odd_dir)
    held_out_ids = {row.photo_id for row in baseline.filter("is_test").collect()}
    tables = make_edge_case_tables()
    tables["photo_tags"] = [
        (photo_id, pos, "many7" if photo_id in held_out_ids else tag, timestamp)
        for photo_id, pos, tag, timestamp in tables["photo_tags"]
    ]
    corrupted_dir = write_tables(tmp_path / "spoiled", **tables)
    result = tags_from_score_vectors(spark, corrupted_dir, vocab_path=vocab_path)
    assert rows_of(result) != rows_of(baseline)
    assert rows_of(result.drop("is_hit")) == rows_of(baseline.drop("is_hit"))


def test_k_means_warns_when_max_steps_is_reached(spark, caplog):
    tag_ids_expr = "array(int(id % 7), int(7 + id % 5)) AS tag_ids"
    photos = spark.range(60).selectExpr("id AS photo_id", tag_ids_expr)
    clusters.cluster_photos(photos, width=12, n_clusters=3, max_steps=1)
    assert "may not have converged" in caplog.text


def test_fewer_distinct_tag_sets_than_clusters(spark):
    photos = spark.range(30).selectExpr(
        "id AS photo_id", "array(int(id % 3)) AS tag_ids"
    )
    result = clusters.cluster_photos(photos, width=5, n_clusters=20)
    assert rows_of(result.groupBy("cluster", "distance").count()) == [
        (c, 0, 10) for c in range(3)
    ]


RANKER_INPUT_SCHEMA = (
    "photo_id long, is_train boolean, scores array<double>, tag_ids array<int>"
)


def test_tag_ranker_accepts_variable_length_vectors(spark):
    train_rows = [(True, [1.0], [2]), (True, [None, 0.9, 0.1], [0, 1])] * 5
    test_rows = [(False, [0.8, 0.1], [2]), (False, [0.0, 0.5, 0.0, 0.5], [0])]
    rows = [(photo_id, *row) for photo_id, row in enumerate(test_rows + train_rows)]
    ranked = tag_ranker.predict_tags(
        spark.createDataFrame(rows, RANKER_INPUT_SCHEMA), 3, 4, k=2
    )
    expected = [(0, 1, 2), (0, 2, 0), (1, 1, 0), (1, 2, 1)]
    assert (
        rows_of(ranked.filter("NOT is_train"), "photo_id", "rank", "tag_id") == expected
    )


def test_blockwise_tag_ranking_matches_full_matrix(spark, monkeypatch):
    monkeypatch.setattr(tag_ranker, "MAX_MATRIX_CELLS", 4 * tag_ranker.PHOTOS_PER_BATCH)
    rng = np.random.default_rng(3)
    scores = rng.dirichlet(np.ones(6), 60)
    has_tag = rng.random((60, 10)) < 0.3
    # Force a tie between two tags in different blocks.
    has_tag[:, 1] = has_tag[:, 9] = rng.random(60) < 0.6
    rows = [
        (n, n < 40, scores[n].tolist(), np.flatnonzero(has_tag[n]).tolist())
        for n in range(60)
    ]
    ranked = tag_ranker.predict_tags(
        spark.createDataFrame(rows, RANKER_INPUT_SCHEMA), 10, 6, k=3
    )
    counts = scores[:40].T @ has_tag[:40] + has_tag[:40].mean(axis=0)
    probabilities = scores @ (counts / (scores[:40].sum(axis=0) + 1)[:, None])
    top_tags = np.argsort(-probabilities.round(12), axis=1, kind="stable")[:, :3]
    expected = [
        (photo_id, pos + 1, tag_id)
        for (photo_id, pos), tag_id in np.ndenumerate(top_tags)
    ]
    assert rows_of(ranked, "photo_id", "rank", "tag_id") == expected


def test_embeddings_predict_held_out_links(spark):
    # Six topics with five classes each. Each tag is linked to all but one class in its topic.
    tag, class_id = np.indices((120, 30)).reshape(2, -1)
    is_linked = (tag % 6 == class_id % 6) & (tag // 6 % 5 != class_id // 6)
    links = pa.table(
        {"tag": tag[is_linked].astype(str), "class_id": class_id[is_linked]}
    )
    embeddings_df = embeddings.learn_embeddings(
        spark.createDataFrame(links).selectExpr("*", "3 AS n_both", "12 AS n_tag")
    )
    vectors = spark.createDataFrame(embeddings_df.toArrow())
    for kind, node, target_kind in [
        ("tag", 0, "class"),
        ("tag", 47, "class"),
        ("class", 8, "tag"),
    ]:
        matches = rows_of(
            embeddings.search(vectors, kind, str(node), target_kind, k=5), "node"
        )
        assert [int(neighbour) % 6 for (neighbour,) in matches] == [node % 6] * 5
    assert embeddings.search(vectors, "tag", "unknown", "class").isEmpty()
