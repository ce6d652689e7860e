"""Text shingling and random trees for generating near-duplicate candidates.

Implements the Chosen Path branching of Christiani, Pagh and Sivertsen (2018). Each node samples
`1 / threshold` MinHash functions on average, and each function routes a set to the child keyed by
its minimum hash. Two sets collide with probability equal to their Jaccard similarity, so a pair at
the threshold shares one node per level in expectation, while less similar pairs are filtered out.
"""

import math
import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

from taglens.functions.draws import splitmix64
from taglens.llm.arrays import is_run_start, lengths_to_offsets, segment_ids
from taglens.llm.words import Words

# Number of tree levels traversed between shuffles.
LEVELS_PER_PASS = 3
# Nodes at this depth are compared exhaustively, regardless of size.
MAX_DEPTH = 12

SHINGLE_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A non-blank text with fewer than `shingle_words` words produces a single shingle.
    """
    words = Words.split(texts, lower=True)
    offsets = lengths_to_offsets(words.lengths + shingle_words)
    padded_hashes = np.zeros(offsets[-1] + shingle_words, np.uint64)
    padded_hashes[
        np.arange(len(words.codes)) + shingle_words * segment_ids(words.lengths)
    ] = words.hashes()
    shingles = np.zeros(offsets[-1], np.uint64)
    for position in range(shingle_words):
        shingles = (
            shingles * SHINGLE_HASH_MULTIPLIER
            + padded_hashes[position : position + offsets[-1]]
        )
    shingles = splitmix64(shingles)
    counts = np.maximum(words.lengths - shingle_words + 1, words.lengths > 0)
    sorted_shingles = (
        np.sort(shingles[start : start + count])
        for start, count in zip(offsets, counts)
    )
    return [hashes[is_run_start(hashes)] for hashes in sorted_shingles]


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest with enough independent trees to find a pair at `threshold` with probability `recall`."""

    threshold: float
    recall: float
    seed: int

    def __post_init__(self):
        if not (0.5 <= self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError(
                "threshold must lie in [0.5, 1) and recall between 0 and 1"
            )

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(str(self.threshold)).as_integer_ratio()

    def is_similar(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Check whether Jaccard similarities meet the threshold, using exact integer arithmetic."""
        numerator, denominator = self._ratio
        return intersection_sizes * denominator >= union_sizes * numerator

    @cached_property
    def n_trees(self) -> int:
        """Number of trees needed to meet `recall` even if a pair must collide down to `MAX_DEPTH`."""
        fork_prob, miss_prob = 1 / self.threshold - 1, 0.0
        for _ in range(MAX_DEPTH):
            branch_miss_prob = 1 - self.threshold * (1 - miss_prob)
            miss_prob = (
                1 - fork_prob
            ) * branch_miss_prob + fork_prob * branch_miss_prob**2
        return math.ceil(math.log(1 - self.recall) / math.log(miss_prob))

    def top_nodes(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return the nodes each set reaches across all trees after the first pass."""
        rng = random.Random(self.seed)
        roots = [rng.getrandbits(63) for _ in range(self.n_trees)]
        return self.descend(sets, roots, LEVELS_PER_PASS)

    def descend(
        self, sets: Sequence[np.ndarray], nodes: Sequence[int], levels: int
    ) -> np.ndarray:
        """Return the node ids `levels` below `nodes`, with one row per set and one column per path.

        All sets must be non-empty.
        """
        tokens = np.concatenate(sets).astype(np.uint32)
        starts = lengths_to_offsets(np.array([len(shingles) for shingles in sets]))[:-1]

        def traverse(
            path_seed: int, node_ids: np.ndarray, depth: int
        ) -> Iterator[np.ndarray]:
            if depth == levels:
                yield node_ids
                return
            rng = random.Random(path_seed)
            for _ in range(int(1 / self.threshold + rng.random())):
                branch_seed = rng.getrandbits(64)
                min_hashes = np.minimum.reduceat(
                    tokens * np.uint32(branch_seed >> 32 | 1), starts
                )
                child_ids = splitmix64((node_ids ^ np.uint64(branch_seed)) + min_hashes)
                yield from traverse(branch_seed, child_ids, depth + 1)

        initial_ids = np.zeros(len(sets), np.uint64)
        paths = [
            node_ids for node in nodes for node_ids in traverse(node, initial_ids, 0)
        ]
        return np.column_stack(paths).view(np.int64)
