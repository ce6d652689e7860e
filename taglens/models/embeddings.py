"""Embed tags and classes in a shared vector space and search it for nearest neighbours."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, desc, expr

from taglens.defaults import SEED
from taglens.operators.graph import union_as_nodes
from taglens.sources.scratch import broadcast_if_small, materialize, release


def _normalized_weighted_sum(
    df: DataFrame, key: str, dim_cols: Sequence[str]
) -> DataFrame:
    """Return the L2-normalized sum of vectors for each key, weighted by `weight`."""
    sums = df.groupBy(key).agg(*(expr(f"sum(weight * {x}) AS {x}") for x in dim_cols))
    norm = f"sqrt({' + '.join(f'{x} * {x}' for x in dim_cols)})"
    return sums.selectExpr("*", f"greatest({norm}, 1e-300) AS length").selectExpr(
        key, *(f"{x} / length AS {x}" for x in dim_cols)
    )


def learn_embeddings(
    edges: DataFrame, n_dimensions: int = 64, n_iterations: int = 2, seed: int = SEED
) -> DataFrame:
    """Return (kind, node, vector) for every tag and class in `graph.tag_class_links`.

    Uses iterated random projection (Chen et al., 2019). Class vectors are initialized randomly, so
    they are nearly orthogonal. Each iteration sets tag vectors to the weighted mean of their
    classes, then class vectors to the weighted mean of their tags, so nodes that share photos
    become similar. More iterations favour broad subjects over individual classes. Vectors are
    L2-normalized, so their dot product is the cosine similarity.

    Unlike alternating least squares, this needs only sums, so no task has to hold all the tags of
    a hot class.
    """
    # Edge weight: the log-scaled co-occurrence count times its fraction of the tag's photos.
    weight = "ln(1 + n_both) * n_both / n_tag AS weight"
    edges = materialize(edges.selectExpr("tag", "class_id", weight))
    edges_by_tag = edges.repartition("tag")
    # Use one column per dimension to keep the aggregation in whole-stage codegen.
    dim_cols = [f"x{i}" for i in range(n_dimensions)]
    signs = (f"sign(xxhash64({seed}, class_id, '{x}')) AS {x}" for x in dim_cols)
    classes = broadcast_if_small(
        edges.select("class_id").distinct().selectExpr("class_id", *signs)
    )
    for _ in range(n_iterations):
        tags = _normalized_weighted_sum(
            edges_by_tag.join(classes, "class_id"), "tag", dim_cols
        )
        # Both sides are already partitioned by tag, so a sort-merge join needs no shuffle.
        updated = _normalized_weighted_sum(
            edges_by_tag.join(tags.hint("merge"), "tag"), "class_id", dim_cols
        )
        previous = classes
        classes = broadcast_if_small(updated)
        release(previous)
    tags = _normalized_weighted_sum(
        edges_by_tag.join(classes, "class_id"), "tag", dim_cols
    )
    vector = array(*dim_cols).cast("array<float>")
    return union_as_nodes(classes, tags).select("kind", "node", vector.alias("vector"))


def search(
    embeddings: DataFrame, kind: str, node: str, target_kind: str, k: int = 10
) -> DataFrame:
    """Return (node, cosine) for the `k` nodes of `target_kind` most similar to a tag or class."""
    is_query = (col("kind") == kind) & (col("node") == node)
    cosine = "aggregate(zip_with(vector, query, (a, b) -> a * b), 0D, (total, x) -> total + x)"
    return (
        embeddings.filter((col("kind") == target_kind) & ~is_query)
        .withColumn("query", embeddings.filter(is_query).select("vector").scalar())
        .selectExpr("node", f"{cosine} AS cosine")
        .filter("cosine IS NOT NULL")
        .orderBy(desc("cosine"), "node")
        .limit(k)
    )
