"""Random forest data structures and their conversion to and from DataFrames."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from taglens.functions.draws import Holdout
from taglens.sources.scratch import create_literal_df

ROOT = 1

NODE_TYPE = """struct<
    node: int, negatives: bigint, positives: bigint,
    tag_id: int, threshold: double, gain: double>"""

FOREST_SCHEMA = f"""
    target bigint,
    holdout struct<factor: bigint, start: bigint, stop: bigint>,
    trees array<array<{NODE_TYPE}>>"""

LEAF_SCHEMA = """
    target bigint, tree int, leaf int,
    conditions array<struct<tag_id: int, threshold: double, above: boolean>>, vote double"""


class Node(NamedTuple):
    """A tree node with weighted training class counts and, for internal nodes, a split."""

    negatives: int
    positives: int
    tag_id: int | None = None
    threshold: float | None = None
    gain: float = 0.0

    @property
    def size(self) -> int:
        """The weighted number of training rows at this node."""
        return self.negatives + self.positives

    @property
    def vote(self) -> bool:
        """Whether the majority class is positive."""
        return self.positives > self.negatives

    @property
    def probability(self) -> float:
        """The weighted fraction of positive training rows at this node."""
        return self.positives / max(self.size, 1)


# Nodes by ID. Rows at or below node n's threshold go left to 2n; the rest go right to 2n + 1.
Tree = dict[int, Node]


def branch_start(number: int) -> int:
    """Return the topmost node from which this node is reached by taking only left branches."""
    return number // (number & -number)


def get_leaf_ids(tree: Tree) -> list[int]:
    """Return the leaf node IDs. The first leaf receives rows that have none of the split tags."""
    return sorted(
        (n for n, node in tree.items() if node.tag_id is None), key=branch_start
    )


def _truncate_tree(tree: Tree, depth: int) -> Tree:
    return {
        node_id: node if node_id < 2 ** depth else Node(node.negatives, node.positives)
        for node_id, node in tree.items()
        if node_id < 2 ** (depth + 1)
    }


@dataclass(frozen=True)
class Forest:
    """A one-vs-rest random forest. `trees` is empty if there were no positive training rows."""

    target: int
    holdout: Holdout
    trees: Sequence[Tree] = ()

    def pruned(self, n_trees: int, depth: int) -> Self:
        """Return a pruned copy, identical to a forest trained with fewer or shallower trees."""
        return replace(
            self, trees=[_truncate_tree(tree, depth) for tree in self.trees[:n_trees]]
        )


def forests_to_df(spark: SparkSession, forests: Sequence[Forest]) -> DataFrame:
    """Serialize forests to a DataFrame for storage, with one row per forest."""
    rows = (
        {
            "target": forest.target,
            "holdout": asdict(forest.holdout),
            "trees": [
                [
                    {"node": node_id, **node._asdict()}
                    for node_id, node in sorted(tree.items())
                ]
                for tree in forest.trees
            ],
        }
        for forest in forests
    )
    return create_literal_df(spark, rows, FOREST_SCHEMA).coalesce(1)


def load_forests(
    forests_df: DataFrame, targets: Sequence[int] | None = None
) -> list[Forest]:
    """Deserialize the output of `forests_to_df`, optionally filtered to `targets`."""
    filtered_df = (
        forests_df
        if targets is None
        else forests_df.filter(col("target").isin(*targets))
    )
    return [
        Forest(
            row.target,
            Holdout(*row.holdout),
            [{node.node: Node(*node[1:]) for node in tree} for tree in row.trees],
        )
        for row in filtered_df.collect()
    ]


def _leaf_conditions(tree: Tree, leaf: int) -> list[dict]:
    path = (leaf >> shift for shift in reversed(range(leaf.bit_length() - 1)))
    splits = ((tree[node_id // 2], node_id % 2 == 1) for node_id in path)
    return [
        {"tag_id": split.tag_id, "threshold": split.threshold, "above": is_above}
        for split, is_above in splits
    ]


def extract_leaf_rules(spark: SparkSession, forests: Sequence[Forest]) -> DataFrame:
    """Return one decision rule per leaf: the split conditions from the root and the leaf's vote."""
    rows = (
        {
            "target": forest.target,
            "tree": tree_index,
            "leaf": leaf_index,
            "conditions": _leaf_conditions(tree, leaf),
            "vote": float(tree[leaf].vote),
        }
        for forest in forests
        for tree_index, tree in enumerate(forest.trees)
        for leaf_index, leaf in enumerate(get_leaf_ids(tree))
    )
    return create_literal_df(spark, rows, LEAF_SCHEMA)


def summarise_trees(forests_df: DataFrame) -> DataFrame:
    """Return the size, sample count and impurity reduction of each tree from `forests_to_df`."""
    return (
        forests_df.selectExpr("target", "posexplode(trees) AS (tree, nodes)")
        .selectExpr("target", "tree", "inline(nodes)")
        .groupBy("target", "tree")
        .agg(
            expr("length(bin(max(node))) - 1 AS depth"),
            expr("count_if(tag_id IS NULL) AS n_leaves"),
            expr(
                "count_if(tag_id IS NULL AND positives > negatives) AS n_positive_leaves"
            ),
            expr("max(negatives + positives) AS n_sampled"),
            F.sum("gain").alias("impurity_reduction"),
        )
    )


def tag_importance(forests_df: DataFrame) -> DataFrame:
    """Return (target, tag_id, importance): Gini importance of split tags, normalised per forest."""
    return (
        forests_df.selectExpr("target", "inline(flatten(trees))")
        .filter("tag_id IS NOT NULL")
        .groupBy("target", "tag_id")
        .agg(F.sum("gain").alias("gain"))
        .selectExpr(
            "target",
            "tag_id",
            "gain / sum(gain) OVER (PARTITION BY target) AS importance",
        )
    )
