"""Train many one-vs-rest random forests in shared passes over sparse rows.

`pyspark.ml` fits one forest at a time and first densifies every row to one integer per feature,
which turns a photo's five tags into 4 KB. The study needs a forest for each of a thousand classes,
so this module grows the trees of all forests together, one level per Spark job, as in PLANET (Panda
et al., 2009): tasks build partial histograms, a shuffle merges them per tree, and only the best
splits are collected to the driver.

All randomness comes from the rows' split keys (`ticket`) and the seed, and all counts are integers,
so the forests are deterministic regardless of partitioning or task retries.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from taglens.models.blocks import unpack_blocks
from taglens.models.forest.bins import feature_edges
from taglens.models.forest.settings import ForestSettings
from taglens.models.forest.split_search import (
    SPLIT_SCHEMA,
    SplitSearch,
    find_best_splits,
    compute_leaf_histograms,
    empty_histogram,
    plan_level,
)
from taglens.models.forest.trees import ROOT, Forest, Node
from taglens.session import shuffle_partitions

# A task holds at most 64 MB of histograms, which are shuffled in bundles of about 1 MB.
CELLS_PER_PASS = 2**23
CELLS_PER_BUNDLE = 2**17

# Rows per chunk, sized so that their hashes stay in the CPU cache during counting.
TICKETS_IN_CACHE = 50_000


def _partition_searches(
    searches: list[SplitSearch], n_cells: int, settings: ForestSettings
) -> list[list[SplitSearch]]:
    """Partition the searches round-robin into groups of about `n_cells` histogram cells."""
    total_cells = sum(search.tags.size for search in searches) * settings.n_bins * 2
    n_groups = min(math.ceil(total_cells / n_cells), len(searches))
    return [searches[offset::n_groups] for offset in range(n_groups)]


def _compute_root_counts(
    blocks: DataFrame, forests: Sequence[Forest], settings: ForestSettings
) -> DataFrame:
    """Return one row per forest with the `rows` and `positives` counts of each tree's sample.

    Forests with no positive training rows are omitted.
    """
    per_tree_fields = [
        (name, int, (settings.n_trees,)) for name in ("rows", "positives")
    ]
    counts_dtype = np.dtype([("seen", int), *per_tree_fields])

    def count_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(forests), counts_dtype)
        forest_multipliers = [settings.samples(forest) for forest in forests]
        for block in unpack_blocks(batches):
            chunks = np.split(
                block.tickets, range(TICKETS_IN_CACHE, len(block), TICKETS_IN_CACHE)
            )
            for forest, multipliers, totals in zip(forests, forest_multipliers, counts):
                for split_keys in chunks:
                    is_train = ~forest.holdout.test_mask(split_keys)
                    totals["rows"] += settings.sample_sizes(
                        split_keys, is_train, multipliers
                    )
                split_keys = block.tickets.take(block.rows_of_class(forest.target))
                split_keys = split_keys[~forest.holdout.test_mask(split_keys)]
                totals["seen"] += len(split_keys)
                totals["positives"] += [
                    settings.copies(split_keys, multiplier).sum(dtype=int)
                    for multiplier in multipliers
                ]
        packed = pa.array([record.tobytes() for record in counts], pa.binary())
        yield pa.record_batch({"forest": np.arange(len(forests)), "tally": packed})

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffers = (value.as_buffer() for batch in batches for value in batch["tally"])
        (total,) = sum(np.frombuffer(buffer, int) for buffer in buffers).view(
            counts_dtype
        )
        if total["seen"]:
            sample_counts = {name: [total[name]] for name in ("rows", "positives")}
            yield pa.record_batch({"forest": [key[0].as_py()], **sample_counts})

    schema = "forest long, rows array<long>, positives array<long>"
    partial_counts_df = blocks.mapInArrow(count_samples, "forest long, tally binary")
    return partial_counts_df.groupBy("forest").applyInArrow(merge_counts, schema)


def _find_splits(
    blocks: DataFrame, searches: list[SplitSearch], settings: ForestSettings
) -> DataFrame:
    """Find the best split for every leaf in `searches` in one pass over the rows."""
    bundles = _partition_searches(searches, CELLS_PER_BUNDLE, settings)

    def select_splits(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bundle = bundles[key[0].as_py()]
        histogram = empty_histogram(bundle, settings)
        for row in (row for batch in batches for row in batch.to_pylist()):
            cells = np.frombuffer(row["cells"], np.int32)
            histogram.reshape(-1)[cells] += np.frombuffer(
                row["counts"], histogram.dtype
            )
        yield find_best_splits(bundle, histogram)

    # These partitions are small but CPU-intensive to evaluate, so Spark must not coalesce them.
    n_tasks = min(len(bundles), shuffle_partitions(blocks.sparkSession))
    return (
        compute_leaf_histograms(blocks, bundles, settings)
        .repartitionById(n_tasks, "bundle")
        .groupBy("bundle")
        .applyInArrow(select_splits, SPLIT_SCHEMA)
    )


def train_forests(
    blocks: DataFrame, forests: Sequence[Forest], width: int, settings: ForestSettings
) -> list[Forest]:
    """Train each forest on the rows outside its own holdout.

    `blocks` comes from `cached_blocks` and is scanned `depth + 2` times. Only the bin edges and
    one row per node are collected to the driver, regardless of input size.
    """
    forests = [replace(forest, trees=[]) for forest in forests]
    for root_counts in _compute_root_counts(blocks, forests, settings).collect():
        for n_rows, positives in zip(root_counts.rows, root_counts.positives):
            forests[root_counts.forest].trees.append(
                {ROOT: Node(n_rows - positives, positives)}
            )
    trees = [tree for forest in forests for tree in forest.trees]
    holdouts = list(dict.fromkeys(forest.holdout for forest in forests if forest.trees))
    edges = dict(zip(holdouts, feature_edges(blocks, holdouts, width, settings.n_bins)))

    for level in range(settings.depth):
        searches = list(plan_level(forests, edges, level, width, settings))
        for search_group in _partition_searches(searches, CELLS_PER_PASS, settings):
            for split in _find_splits(blocks, search_group, settings).collect():
                tree, node_id = trees[split.tree], split.node
                negatives, positives = tree[node_id][:2]
                tree[node_id] = Node(
                    negatives, positives, split.tag_id, split.threshold, split.gain
                )
                tree[2 * node_id] = Node(
                    negatives - split.negatives, positives - split.positives
                )
                tree[2 * node_id + 1] = Node(split.negatives, split.positives)
    return forests
