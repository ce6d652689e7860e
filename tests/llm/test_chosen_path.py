"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from taglens.llm.chosen_path import near_duplicate_groups
from taglens.llm.chosen_path.forest import MAX_DEPTH, ChosenPathForest
from taglens.llm.jobs import near_duplicate_documents
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_prose,
    words_in,
)


def brute_force(texts, shingle_size):
    """Return each document's distinct shingle count and the minimum id in its component."""
    shingles = {}
    for doc_id, text in texts.items():
        words = words_in(text, lower=True)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    components = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(filter(shingles.get, texts), 2):
        overlap = len(shingles[left] & shingles[right])
        if 100 * overlap >= 80 * (len(shingles[left]) + len(shingles[right]) - overlap):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingles[doc_id]), min(components[doc_id])) for doc_id in texts
    }


def numbered(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def make_adversarial_corpus():
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS, None, "", *[generate_prose(1, 40)] * 20]
    # Pairs with Jaccard similarity of exactly 80/100 and 79/100.
    texts += [
        numbered(0, 104),
        numbered(0, 84),
        numbered(1_000, 1_104),
        numbered(1_000, 1_083),
    ]
    # A chain with disjoint endpoints, a dense cluster, and a star with no edges between leaves.
    texts += [numbered(2_000 + 8 * step, 2_100 + 8 * step) for step in range(15)]
    texts += [
        replace_random_words(generate_prose(2, 150), rng, 1 + n % 5) for n in range(120)
    ]
    texts += [
        generate_prose(3, 120),
        *(replace_random_words(generate_prose(3, 120), rng, 2) for _ in range(60)),
    ]
    # Many documents share a passage, but only the shortest are near-duplicates.
    texts += [
        f"{generate_prose(4, 100)} {generate_prose(100 + n, 4 + n // 2)}"
        for n in range(100)
    ]
    rng.shuffle(texts)
    return {3 * i - 50: text for i, text in enumerate(texts)}


@pytest.mark.parametrize(
    "tile_shingles", [250_000, 2_000], ids=["whole nodes", "tiled nodes"]
)
def test_groups_match_brute_force(spark, tile_shingles):
    texts = make_adversarial_corpus()
    result = near_duplicate_groups(documents(spark, texts), tile_shingles=tile_shingles)
    assert collect_by_id(result, "n_shingles", "component_id") == brute_force(texts, 5)
    assert result.filter("kept != (doc_id = component_id)").isEmpty()


def test_forest_meets_target_recall_at_max_depth():
    forest = ChosenPathForest(threshold=0.8, recall=0.9, seed=0)
    rng = np.random.default_rng(0)

    def random_pair_collides(_):
        tokens = rng.integers(2**63, size=100, dtype=np.uint64)
        roots = rng.integers(2**63, size=forest.n_trees).tolist()
        left, right = forest.descend([tokens[:90], tokens[10:]], roots, MAX_DEPTH)
        return (left == right).any()

    assert 0.86 <= np.mean(list(map(random_pair_collides, range(300)))) <= 0.98


def test_job_matches_brute_force_on_generated_documents(spark, data_root):
    table = pq.read_table(data_root / "sf0.001/documents.parquet").to_pydict()
    result = near_duplicate_documents(spark, str(data_root / "sf0.001"))
    expected = brute_force(dict(zip(table["doc_id"], table["text"])), 4)
    assert collect_by_id(result, "n_shingles", "component_id") == expected
