"""Connected components of a graph, given as (high, low) edges with high > low.

Alternates two steps, as in the star contraction of Kiveris et al. (2014): merge the edges of each
node bucket in one task, then replace each edge's lower endpoint with its parent (pointer jumping).
Edges into a hub are partitioned by their other endpoint, so a giant component does not cause skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from taglens.functions.batches import rebatch
from taglens.operators.buckets import bucket_count, assign_buckets, apply_per_bucket
from taglens.sources.scratch import materialize_with_metrics, release

EDGES_PER_TASK = 1_000_000


def local_components(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return (node, lowest node in its component) for one task's edges, excluding the roots."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = parent != np.arange(len(nodes))
    return nodes[has_parent], nodes[parent[has_parent]]


def _to_star_edges(
    edges: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    high, low = local_components(edges["high"].to_numpy(), edges["low"].to_numpy())
    return high, low, np.full(len(high), np.any(edges["jumped"]))


def _merge_by_node(edges: DataFrame, n_buckets: int) -> DataFrame:
    """Merge edges within each bucket. `is_parent` flags the edge from a node's own bucket."""

    def combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, EDGES_PER_TASK):
            high, low, jumped = _to_star_edges(batch)
            bucket = assign_buckets(high, n_buckets)
            yield pa.record_batch(
                {"high": high, "low": low, "jumped": jumped, "bucket": bucket}
            )

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        high, low, jumped = _to_star_edges(bucket)
        is_parent = assign_buckets(high, n_buckets) == bucket["bucket"][0].as_py()
        return pa.table(
            {"high": high, "low": low, "jumped": jumped, "is_parent": is_parent}
        )

    combined = edges.mapInArrow(
        combine_batches, "high long, low long, jumped boolean, bucket int"
    )
    return apply_per_bucket(
        combined, merge_bucket, "high long, low long, jumped boolean, is_parent boolean"
    )


def _jump_pointers(edges: DataFrame) -> DataFrame:
    parents = edges.filter("is_parent").selectExpr("high AS low", "low AS parent")
    return edges.join(parents, "low", "left").selectExpr(
        "high", "coalesce(parent, low) AS low", "parent IS NOT NULL AS jumped"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one edge from each non-root node to its root, the lowest node in its component.

    The input is read twice, so it should be materialized or cheap to recompute. Only the final
    iteration's output is retained in the shared scratch directory.
    """
    spark = edges.sparkSession
    pending = edges.selectExpr(
        "bigint(high) AS high", "bigint(low) AS low", "false AS jumped"
    )
    n_edges = edges.count()
    was_forest = False
    checkpoints = []
    while True:
        merged, n_edges, n_jumped, n_non_parent = materialize_with_metrics(
            _merge_by_node(pending, bucket_count(spark, n_edges, EDGES_PER_TASK)),
            *("count(*)", "count_if(jumped)", "count_if(NOT is_parent)"),
        )
        release(*checkpoints)
        if not n_edges or (was_forest and not n_jumped):
            return merged.select("high", "low")
        pending = _jump_pointers(merged)
        was_forest = not n_non_parent
        checkpoints = [merged]
