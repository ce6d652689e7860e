"""Random forest hyperparameters and bootstrap sampling."""

import math
from dataclasses import dataclass

import numpy as np

from taglens.defaults import SEED
from taglens.functions.draws import multiplicative_hash, hash_multiplier
from taglens.models.forest.trees import Forest


def _build_poisson_table() -> np.ndarray:
    """Build a lookup table from 16 random bits to a Poisson(1) bootstrap weight."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
    return np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)


POISSON_TABLE = _build_poisson_table()
# Minimum hash values for a bootstrap weight of at least 1, at least 2, and so on.
POISSON_THRESHOLDS = (
    POISSON_TABLE.searchsorted(np.arange(POISSON_TABLE[-1]), "right") << 16
).astype(np.uint32)


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. Splits are chosen from score quantiles to minimise Gini impurity."""

    n_trees: int = 3
    depth: int = 4
    n_bins: int = 32
    # Fraction of features considered at each node. By default, sqrt(width) features are used.
    feature_share: float | None = None
    bootstrap: bool = True
    seed: int = SEED

    def __post_init__(self):
        if self.n_trees < 1 or not 0 <= self.depth <= 30 or not 2 <= self.n_bins <= 256:
            raise ValueError(
                f"A forest needs a tree, a depth up to 30 and 2 to 256 bins: {self}"
            )

    def features_per_node(self, width: int) -> int:
        """Return how many of the `width` features to sample at each node."""
        return math.ceil(
            width * self.feature_share if self.feature_share else math.sqrt(width)
        )

    def samples(self, forest: Forest) -> list[int]:
        """Return the hash multiplier that determines each tree's bootstrap sample."""
        seed_parts = (self.seed, forest.target, forest.holdout.start)
        return [
            hash_multiplier("sample", *seed_parts, tree) for tree in range(self.n_trees)
        ]

    def copies(self, split_keys: np.ndarray, multiplier: int) -> np.ndarray:
        """Return each row's bootstrap weight (number of occurrences) in one tree's sample."""
        if self.bootstrap:
            return POISSON_TABLE.take(multiplicative_hash(split_keys, multiplier) >> 16)
        return np.ones(len(split_keys), np.uint8)

    def sample_sizes(
        self, split_keys: np.ndarray, is_train: np.ndarray, multipliers: list[int]
    ) -> list[int]:
        """Return the sum of `copies` over the training rows per sample, without table lookups."""
        if not self.bootstrap:
            return [np.count_nonzero(is_train)] * len(multipliers)
        # Zeroing a split key excludes the row: 0 hashes to 0, which always has weight 0.
        train_keys = split_keys * is_train
        sample_hashes = (
            multiplicative_hash(train_keys, multiplier) for multiplier in multipliers
        )
        return [
            sum(
                np.count_nonzero(hashes >= threshold)
                for threshold in POISSON_THRESHOLDS
            )
            for hashes in sample_hashes
        ]


# Presence features are binary, and a node must sample many tags to find an informative one.
PRESENCE_SETTINGS = ForestSettings(n_trees=24, depth=6, n_bins=2, feature_share=0.2)
