"""Jobs that train models other than random forests on the archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taglens.defaults import SEED, TARGETS, VOCAB_SIZE
from taglens.models import best_class, clusters, embeddings, linear, tag_ranker
from taglens.operators import archive, features, graph
from taglens.operators.vocabulary import with_tags
from taglens.sources.scratch import materialize
from taglens.sources.store import Store
from taglens.sources.tables import read_archive, read_table


def linear_target_baseline(
    spark: SparkSession,
    data_dir: str,
    targets: Sequence[int] = TARGETS,
    vocab_size: int = VOCAB_SIZE,
    vocab_path: str | None = None,
) -> DataFrame:
    """Fit a logistic regression per target on the same observations as the forests.

    Returns one row per `target` and tag with its `weight`; tag id -1 is the intercept. The model
    is lightly regularised and trained on all observations.
    """
    tags, scores = read_archive(spark, data_dir)
    vocabulary = materialize(
        archive.load_or_build_vocabulary(tags, vocab_size, vocab_path)
    )
    df = materialize(features.observations(tags, scores, vocabulary).drop("photo_id"))
    weights = with_tags(
        linear.fit_linear_models(df, targets, vocab_size), vocabulary, "left"
    )
    valid_weights = weights.filter(f"tag IS NOT NULL OR tag_id = {linear.INTERCEPT}")
    return valid_weights.select("target", "tag_id", "tag", "weight")


def best_class_from_tags(
    spark: SparkSession,
    data_dir: str,
    vocab_size: int = VOCAB_SIZE,
    vocab_path: str | None = None,
) -> DataFrame:
    """Train a model to predict a photo's top class from its tags, and apply it to every photo.

    Returns one row per scored photo that has a vocabulary tag, with its `best_class`, holdout flag
    and `predicted_class`.
    """
    tags, scores = read_archive(spark, data_dir)
    vocabulary = archive.load_or_build_vocabulary(tags, vocab_size, vocab_path)
    labelled = archive.labelled_tag_sets(tags, scores, vocabulary)
    return best_class.predict_best_class(labelled, vocab_size)


def tags_from_score_vectors(
    spark: SparkSession,
    data_dir: str,
    vocab_size: int = VOCAB_SIZE,
    k: int = 5,
    vocab_path: str | None = None,
) -> DataFrame:
    """Train a model to predict a photo's tags from its score vector, and flag correct predictions.

    Returns one row per photo and `rank` with the holdout flag, the predicted `tag_id`, and
    `is_hit`, which is true if the photo has that tag.
    """
    tags = read_table(spark, data_dir, "photo_tags")
    vectors = read_table(spark, data_dir, "score_vectors")
    vocabulary = materialize(
        archive.load_or_build_vocabulary(tags, vocab_size, vocab_path)
    )
    # Semi-join first so the tag sets can often be broadcast, avoiding a shuffle of wide vectors.
    tag_sets = archive.tag_sets(tags, vocabulary).join(vectors, "photo_id", "left_semi")
    tagged_vectors = vectors.filter("size(scores) > 0").join(
        materialize(tag_sets), "photo_id"
    )
    photos = features.train_test_split(
        features.with_split_key(tagged_vectors, "photo_id")
    )
    (n_classes,) = vectors.selectExpr("coalesce(max(size(scores)), 0)").first()
    return tag_ranker.predict_tags(photos, vocabulary.count(), n_classes, k).selectExpr(
        "photo_id",
        "rank",
        "NOT is_train AS is_test",
        "tag_id",
        "array_contains(tag_ids, tag_id) AS is_hit",
    )


def photo_tag_clusters(
    spark: SparkSession,
    data_dir: str,
    vocab_size: int = VOCAB_SIZE,
    n_clusters: int = 20,
    seed: int = SEED,
    max_iter: int = clusters.MAX_ITERATIONS,
    vocab_path: str | None = None,
) -> DataFrame:
    """Cluster photos by tags only, and join their predicted classes for comparison.

    Returns one row per photo that has a vocabulary tag, with its `best_class` (if any), `cluster`
    and squared `distance` to the centroid. Warns if clustering does not converge within `max_iter`.
    """
    tags, scores = read_archive(spark, data_dir)
    tag_sets = archive.tag_sets(
        tags, archive.load_or_build_vocabulary(tags, vocab_size, vocab_path)
    )
    return (
        clusters.cluster_photos(tag_sets, vocab_size, n_clusters, seed, max_iter)
        .join(archive.best_classes(scores), "photo_id", "left")
        .selectExpr("photo_id", "class_id AS best_class", "cluster", "distance")
    )


def tag_class_embeddings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_dimensions: int = 64,
) -> DataFrame:
    """Train and save joint tag and class embeddings for use with `embeddings.search`.

    Returns one row per tag or class (`kind`, `node`) that shares at least two photos with a node
    of the other kind. Each `vector` has unit norm.
    """
    edges = graph.tag_class_links(*read_archive(spark, data_dir))
    vectors = embeddings.learn_embeddings(edges, n_dimensions)
    return Store(spark, out_dir).write("embeddings", vectors)
