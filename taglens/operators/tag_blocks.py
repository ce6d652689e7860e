"""Rank tags using a class-by-tag matrix that may not fit in task memory.

A tag's score depends only on its own column, so the matrix is split into *blocks* of columns that
fit in memory. Each block takes one scan of the photos, and the per-block top-k results are merged.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import transform

from taglens.operators.ranking import Order, top_per_group
from taglens.sources.scratch import materialize


def tag_blocks(n_tags: int, n_classes: int, max_cells: int) -> list[range]:
    """Split tag ids into consecutive ranges of at most `max_cells` cells, or else a single tag."""
    width = max(1, max_cells // max(1, n_classes))
    return [
        range(start, min(start + width, n_tags))
        for start in range(0, max(1, n_tags), width)
    ]


def block_column_indices(block: range, tag_ids: Column | str) -> Column:
    """Filter `tag_ids` to those in `block` and convert them to block-relative column indices."""
    ids_in_block = F.filter(
        tag_ids, lambda tag_id: tag_id.between(block.start, block.stop - 1)
    )
    return transform(ids_in_block, lambda tag_id: tag_id - block.start)


def top_k_across_blocks(
    blocks: list[range],
    rank_block: Callable[[range], DataFrame],
    order_by: Order,
    k: int,
) -> DataFrame:
    """Merge the per-block results of `rank_block` into each photo's overall top `k` tags.

    `rank_block` must return `photo_id` and `rank` columns, and `order_by` must match its ranking.
    Only one block's matrix is in memory at a time, and a single block needs no shuffle.
    """
    if len(blocks) == 1:
        return rank_block(blocks[0])
    candidates = reduce(
        DataFrame.union, (materialize(rank_block(block)) for block in blocks)
    )
    return top_per_group(candidates, ["photo_id"], order_by, k)
