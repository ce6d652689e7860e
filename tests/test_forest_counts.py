"""Test the forest trainer's optimized counts against row-by-row reference counts."""

import numpy as np
import pyarrow as pa
import pytest

from taglens.functions.draws import Holdout
from taglens.models import blocks
from taglens.models.forest import bins, split_search
from taglens.models.forest.settings import ForestSettings
from taglens.models.forest.trees import Forest, Node

WIDTH = 12


def test_jvm_leaf_histograms_match_row_by_row_counts(spark, monkeypatch):
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 700)
    rng = np.random.default_rng(0)
    has_tag = rng.random((3_000, WIDTH)) < 0.4
    class_ids = rng.integers(0, 3, 3_000)
    scores = rng.choice([0, *bins.GRID[900::10], *rng.random(20), 1], 3_000)
    split_keys = rng.integers(0, 2**32, 3_000)
    tag_ids = pa.array(map(np.flatnonzero, has_tag), pa.list_(pa.int32()))
    table = pa.table([split_keys, class_ids, scores, tag_ids], list(blocks.COLUMNS))

    low, high = bins.GRID[[920, 980]]
    tree = {
        1: Node(900, 40, 0, low),
        2: Node(480, 20, 1, high),
        3: Node(420, 20, 2, 0.0),
    }
    tree |= {4: Node(470, 10), 5: Node(10, 10), 6: Node(410, 10), 7: Node(10, 10)}
    settings = ForestSettings(n_trees=1, n_bins=6)
    forest = Forest(1, Holdout.folds(3)[1], [tree])
    edges = np.tile(np.int16([0, 910, 910, 960, 1_000]), (WIDTH, 1))
    (search,) = split_search.plan_level(
        [forest], {forest.holdout: edges}, 2, WIDTH, settings
    )
    assert search.is_large.tolist() == [True, True, False, False]

    actual = split_search.empty_histogram([search], settings)
    with blocks.cached_blocks(
        spark.createDataFrame(table).repartition(2), WIDTH
    ) as blocks_df:
        for row in split_search.compute_leaf_histograms(
            blocks_df, [[search]], settings
        ).collect():
            actual.flat[np.frombuffer(row.cells, np.int32)] += np.frombuffer(
                row.counts, np.int64
            )

    features = has_tag * scores[:, None]
    split_keys = split_keys.astype(np.uint32)
    leaf_ids = np.where(
        features[:, 0] > low, 6 + (features[:, 2] > 0), 4 + (features[:, 1] > high)
    )
    weights = settings.copies(split_keys, search.sample) * ~forest.holdout.test_mask(
        split_keys
    )
    bin_ids = (scores[:, None] > bins.GRID[edges[0]]).sum(axis=1)
    expected = np.zeros_like(actual)
    for (leaf, candidate), tag in np.ndenumerate(search.tags):
        mask = (leaf_ids == search.nodes[leaf]) & has_tag[:, tag]
        labels = (class_ids[mask] == forest.target).astype(int)
        np.add.at(expected[leaf, candidate], (bin_ids[mask], labels), weights[mask])
    assert expected.any(axis=(1, 2)).all() and (actual == expected).all()


@pytest.mark.parametrize("bootstrap", [True, False])
def test_sample_size_equals_sum_of_row_weights(bootstrap):
    settings = ForestSettings(bootstrap=bootstrap)
    samples = [1, 12_345, 2**31 - 1]
    boundaries = np.arange(2**16, dtype=np.uint32) << 16
    split_keys = np.concatenate([boundaries, boundaries - 1, boundaries])
    is_train = np.arange(len(split_keys)) < 2**17
    expected = [
        settings.copies(split_keys[is_train], sample).sum() for sample in samples
    ]
    assert settings.sample_sizes(split_keys, is_train, samples) == expected
