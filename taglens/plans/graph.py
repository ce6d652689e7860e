"""Graph analysis jobs over the archive's photos, tags and classes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from taglens.defaults import TARGETS
from taglens.operators import graph
from taglens.sources.tables import read_archive


def tag_class_components(
    spark: SparkSession, data_dir: str, min_share: float = 0.25
) -> DataFrame:
    """Find the connected components of the tag-class graph.

    A tag has an edge to each class detected in at least two, and at least `min_share`, of its
    photos. Returns one row per connected tag or class (`kind`, `node`) with its component id
    (`family`, the component's lowest class id) and the component's class and tag counts.
    """
    edges = graph.tag_class_links(*read_archive(spark, data_dir))
    return graph.families(edges.filter(col("n_both") >= min_share * col("n_tag")))


def target_related_tags(
    spark: SparkSession,
    data_dir: str,
    targets: Sequence[int] = TARGETS,
    n_steps: int = 20,
) -> DataFrame:
    """Rank directly and indirectly related tags and classes using a random walk with restart.

    Returns one row per `target` and tag or class (`kind`, `node`) reached by the walk. `mass` sums
    to 1 per target.
    """
    edges = graph.tag_class_links(*read_archive(spark, data_dir))
    return graph.random_walk_with_restart(edges, targets, n_steps)


def spread_class_scores(
    spark: SparkSession,
    data_dir: str,
    targets: Sequence[int] = TARGETS,
    n_steps: int = 10,
) -> DataFrame:
    """Estimate target scores for unscored photos by propagating scores through shared tags.

    Returns one row per `target` and tagged, unscored photo with its `n_tags` and an `estimate`
    between 0 and 1.
    """
    return graph.propagate_scores(*read_archive(spark, data_dir), targets, n_steps)
