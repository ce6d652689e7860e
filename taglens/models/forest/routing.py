"""Vectorized decision tree traversal for the rows of a block."""

import numpy as np

from taglens.models.blocks import Block
from taglens.models.forest.trees import Forest, Tree, branch_start, get_leaf_ids


def get_routing_steps(tree: Tree) -> list[tuple[int, float, int, int]]:
    """Return (tag, threshold, source leaf index, target leaf index) per split, in node order."""
    leaf_indices = {
        branch_start(leaf): index for index, leaf in enumerate(get_leaf_ids(tree))
    }
    return [
        (
            node.tag_id,
            node.threshold,
            leaf_indices[branch_start(node_id)],
            leaf_indices[2 * node_id + 1],
        )
        for node_id, node in sorted(tree.items())
        if node.tag_id is not None
    ]


def route_to_leaves(block: Block, tree: Tree) -> np.ndarray:
    """Return each row's leaf as an index into `get_leaf_ids(tree)`.

    All rows start in the first leaf, and each split visits only the rows above its threshold.
    """
    splits = get_routing_steps(tree)
    leaf_indices = np.zeros(len(block), np.min_scalar_type(len(splits) + 1))
    for tag, threshold, source, target in splits:
        rows = block.rows_above(tag, threshold)
        leaf_indices[rows.compress(leaf_indices.take(rows) == source)] = target
    return leaf_indices


def count_votes(block: Block, forest: Forest) -> np.ndarray:
    """Count the trees that predict the positive class for each row."""
    votes = np.zeros(len(block), np.min_scalar_type(len(forest.trees)))
    for tree in forest.trees:
        leaf_votes = np.array([tree[leaf].vote for leaf in get_leaf_ids(tree)])
        # Most rows stay in the first leaf, so only the others are looked up.
        tree_votes = np.full(len(block), leaf_votes[0])
        if (leaf_votes != leaf_votes[0]).any():
            leaf_indices = route_to_leaves(block, tree)
            (moved_rows,) = (leaf_indices > 0).nonzero()
            tree_votes[moved_rows] = leaf_votes.take(leaf_indices.take(moved_rows))
        votes += tree_votes.view(np.uint8)
    return votes


def predict_probabilities(block: Block, forest: Forest) -> np.ndarray:
    """Return each row's mean positive-class probability across trees, or 0 if there are none."""
    total = np.zeros(len(block))
    for tree in forest.trees:
        total += np.take(
            [tree[leaf].probability for leaf in get_leaf_ids(tree)],
            route_to_leaves(block, tree),
        )
    return total / max(len(forest.trees), 1)
