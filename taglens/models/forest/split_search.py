"""Split finding for one tree level: build histograms and evaluate candidate splits."""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from taglens import jvm
from taglens.functions.draws import Holdout
from taglens.models.forest.bins import GRID, quantize_scores
from taglens.models.forest.routing import get_routing_steps
from taglens.models.forest.settings import POISSON_TABLE, ForestSettings
from taglens.models.forest.trees import ROOT, Forest, Tree, get_leaf_ids

# Smaller gains are rounding noise.
MIN_GAIN = 1e-9

# A node's best split, with the class counts of the rows above its threshold.
SPLIT_SCHEMA = """tree bigint, node bigint, tag_id int, threshold double, gain double,
    negatives bigint, positives bigint"""


class SplitSearch(NamedTuple):
    """The leaves of one tree to split next, with their candidate splits."""

    # The tree's index across all forests.
    number: int
    forest: Forest
    tree: Tree
    sample: int
    # Per leaf: its node ID, its index in `get_leaf_ids(tree)`, and a row of candidate tags.
    nodes: np.ndarray
    places: np.ndarray
    tags: np.ndarray
    # Bin edges for each candidate tag, in order.
    edges: np.ndarray
    # For the first leaf and other large leaves, lookup by tag is faster than lookup by row.
    is_large: np.ndarray

    def pack(self, bundle_id: int, offset: int, n_bins: int) -> bytes:
        """Serialize for `LeafHistograms`, with counts at `offset` in the bundle's histogram."""
        holdout = self.forest.holdout
        sampling_params = [
            self.forest.target,
            holdout.start,
            holdout.stop,
            holdout.factor,
            self.sample,
        ]
        splits = [
            (tag, quantize_scores(threshold), *leaf_indices)
            for tag, threshold, *leaf_indices in get_routing_steps(self.tree)
        ]
        header = [bundle_id, offset, n_bins, *self.tags.shape, np.size(splits)]
        fields = (header, splits, self.places, self.is_large, self.tags)
        return np.int64(sampling_params).tobytes() + b"".join(
            np.int32(field).tobytes() for field in fields
        )


def plan_level(
    forests: Sequence[Forest],
    edges: Mapping[Holdout, np.ndarray],
    level: int,
    width: int,
    settings: ForestSettings,
) -> Iterator[SplitSearch]:
    """Yield a `SplitSearch` for each tree that has impure leaves at this level."""
    n_tags = settings.features_per_node(width)
    trees = (
        (forest, tree, multiplier)
        for forest in forests
        for tree, multiplier in zip(forest.trees, settings.samples(forest))
    )
    for tree_index, (forest, tree, multiplier) in enumerate(trees):
        impure_leaves = [
            (leaf, leaf_index, tree[leaf].size)
            for leaf_index, leaf in enumerate(get_leaf_ids(tree))
            if leaf >= 2 ** level and tree[leaf].negatives and tree[leaf].positives
        ]
        if impure_leaves:
            nodes, leaf_indices, sizes = np.array(impure_leaves).T
            random_keys = np.random.default_rng([multiplier, level]).random(
                (len(impure_leaves), width)
            )
            tags = np.sort(random_keys.argpartition(n_tags - 1)[:, :n_tags]).astype(
                np.int32
            )
            is_large = (leaf_indices == 0) | (sizes * width > tree[ROOT].size * n_tags)
            tag_edges = edges[forest.holdout][tags.ravel()]
            yield SplitSearch(
                tree_index,
                forest,
                tree,
                multiplier,
                nodes,
                leaf_indices,
                tags,
                tag_edges,
                is_large,
            )


def compute_leaf_histograms(
    blocks: DataFrame,
    bundles: Sequence[Sequence[SplitSearch]],
    settings: ForestSettings,
) -> DataFrame:
    """Return a sparse histogram per bundle and partition as (bundle, cells, counts).

    A histogram counts the sampled training rows by (leaf, candidate, bin, label). This takes a few
    operations per tree and row, so it runs as a single JVM loop local to the cached blocks.
    """
    sizes, packed, edges = [], [], []
    for bundle_id, bundle in enumerate(bundles):
        sizes.append(0)
        for search in bundle:
            packed.append(search.pack(bundle_id, sizes[-1], settings.n_bins))
            edges.append(search.edges.astype(np.int16).tobytes())
            sizes[-1] += search.tags.size * settings.n_bins * 2
    plan = np.int32([len(packed), len(sizes), *sizes]).tobytes() + b"".join(packed)
    weight_table = POISSON_TABLE if settings.bootstrap else np.ones_like(POISSON_TABLE)
    arguments = GRID.tobytes(), weight_table.tobytes(), plan, b"".join(edges)
    schema = StructType.fromDDL("bundle int, cells binary, counts binary")
    return jvm.map_partitions(blocks, "LeafHistograms", arguments, schema)


def empty_histogram(
    searches: Sequence[SplitSearch], settings: ForestSettings
) -> np.ndarray:
    """Allocate a zeroed histogram with the leaves of all searches along the first axis."""
    n_leaves = sum(len(search.nodes) for search in searches)
    return np.zeros((n_leaves, searches[0].tags.shape[1], settings.n_bins, 2), np.int64)


def _weighted_gini_impurity(counts: np.ndarray) -> np.ndarray:
    """Return Gini impurity times the row count, given (negatives, positives) on the last axis."""
    return (
        2.0
        * counts[..., 0]
        * counts[..., 1]
        / np.maximum(counts[..., 0] + counts[..., 1], 1)
    )


def find_best_splits(
    searches: Sequence[SplitSearch], histogram: np.ndarray
) -> pa.RecordBatch:
    """Return each leaf's best split as a `SPLIT_SCHEMA` row, if it reduces impurity.

    A tag's histogram omits rows without that tag. They are recovered by subtracting from the
    leaf's totals.
    """
    leaf_stats = np.array(
        [
            (search.number, node, *search.tree[node][:2])
            for search in searches
            for node in search.nodes
        ]
    )
    totals = leaf_stats[:, None, 2:]
    right_counts = (
        histogram[:, :, :0:-1].cumsum(axis=2)[:, :, ::-1].reshape(len(totals), -1, 2)
    )
    gains = (
        _weighted_gini_impurity(totals)
        - _weighted_gini_impurity(right_counts)
        - _weighted_gini_impurity(totals - right_counts)
    )
    (leaf,) = (gains.max(axis=1) > MIN_GAIN).nonzero()
    best_split = gains.argmax(axis=1)[leaf]
    edges = np.vstack([search.edges for search in searches]).reshape(gains.shape)
    candidate = best_split // (histogram.shape[2] - 1)
    return pa.record_batch(
        {
            "tree": leaf_stats[leaf, 0],
            "node": leaf_stats[leaf, 1],
            "tag_id": np.vstack([search.tags for search in searches])[leaf, candidate],
            "threshold": GRID[edges[leaf, best_split]],
            "gain": gains[leaf, best_split],
            "negatives": right_counts[leaf, best_split, 0],
            "positives": right_counts[leaf, best_split, 1],
        }
    )
