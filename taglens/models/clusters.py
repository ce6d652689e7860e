"""Cluster photos by tag similarity."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, explode, expr, lit

from taglens.defaults import SEED
from taglens.operators.archive import with_total_marker
from taglens.operators.features import with_sparse_features
from taglens.sources.scratch import materialize

log = logging.getLogger(__name__)

MAX_ITERATIONS = 50


def _cluster_means(assignments: DataFrame, width: int) -> DataFrame:
    """Return (cluster, mean, squared_norm), where `mean` is an array indexed by tag id."""
    return (
        assignments.select(
            "cluster", "n_photos", explode(with_total_marker("tag_ids")).alias("tag_id")
        )
        .groupBy("cluster", "tag_id")
        .agg(F.sum("n_photos").alias("n"))
        .groupBy("cluster")
        .agg(
            F.max("n").alias("size"),
            expr("map_from_entries(collect_list((coalesce(tag_id, -1), n))) AS counts"),
        )
        .selectExpr(
            "cluster",
            f"transform(sequence(0, {width - 1}), tag -> coalesce(counts[tag], 0) / size) AS mean",
            "aggregate(mean, 0D, (total, share) -> total + share * share) AS squared_norm",
        )
    )


def cluster_photos(
    tag_sets: DataFrame,
    width: int,
    n_clusters: int,
    seed: int = SEED,
    max_steps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Run k-means on multi-hot tag vectors and return (photo_id, cluster, distance).

    `distance` is the squared distance to the mean of the cluster's final members. Logs a
    convergence warning if training uses all `max_steps` iterations.
    """
    if n_clusters < 2:
        raise ValueError("n_clusters must be at least 2")
    photos = materialize(tag_sets)
    tag_set_counts = photos.groupBy("tag_ids").agg(count("*").alias("n_photos"))
    points = materialize(with_sparse_features(tag_set_counts, width, lit(1.0)))
    # Spark's k-means fails without k distinct initial centroids, which deduplicated points ensure.
    k = min(n_clusters, points.count())
    if k < 2:
        return photos.selectExpr("photo_id", "0 AS cluster", "0D AS distance")
    kmeans = KMeans(
        k=k, initMode="random", seed=seed, maxIter=max_steps, weightCol="n_photos"
    )
    model = kmeans.setPredictionCol("cluster").fit(points)
    if model.summary.numIter >= max_steps:
        log.warning("K-means used all %d steps and may not have converged.", max_steps)
    # |x - m|^2 = |m|^2 + the sum of (1 - 2m) over the photo's tags.
    distance = (
        "aggregate(tag_ids, squared_norm, (total, tag) -> total + 1 - 2 * mean[tag])"
    )
    # The cluster means have only k rows, so they are safe to broadcast.
    return (
        model.transform(with_sparse_features(photos, width, lit(1.0)))
        .join(broadcast(_cluster_means(model.transform(points), width)), "cluster")
        .selectExpr("photo_id", "cluster", f"greatest({distance}, 0) AS distance")
    )
