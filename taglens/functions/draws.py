"""Deterministic sampling and train/test splits based on a hash of each row's key.

`rand()` and `randomSplit` depend on partitioning and can change when a task is retried. Instead,
each row gets a 32-bit hash of its key (the `ticket` column). Multiplying the hash by a random odd
number gives a new uniform value, so one hash supports any number of independent splits, and the
same split can be evaluated in both Spark SQL and NumPy.
"""

import hashlib
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, shiftrightunsigned, xxhash64

HASH_RANGE = 2**32


def ticket(*keys: Column | str, seed: int) -> Column:
    """Hash the key columns to a uniformly distributed integer in [0, `HASH_RANGE`)."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 32)


def hash_multiplier(*salts: object) -> int:
    """Derive a pseudorandom odd multiplier from `salts`, small enough to avoid bigint overflow."""
    digest = hashlib.blake2b("/".join(map(str, salts)).encode(), digest_size=4).digest()
    return int.from_bytes(digest) >> 1 | 1


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed `uint64` values with the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def multiplicative_hash(key_hashes: np.ndarray, multiplier: int) -> np.ndarray:
    """Rehash `uint32` key hashes by multiplying them modulo 2**32."""
    return key_hashes * np.uint32(multiplier)


@dataclass(frozen=True)
class Holdout:
    """A test set of the rows whose multiplicative hash falls in [`start`, `stop`)."""

    factor: int = 1
    start: int = 0
    stop: int = 0

    @classmethod
    def random(cls, train_fraction: float, *salts: object) -> Self:
        """Create a split that assigns each row to training with probability `train_fraction`.

        Different salts give independent splits.
        """
        if not 0 <= train_fraction <= 1:
            raise ValueError(
                f"train_fraction must lie between 0 and 1, not {train_fraction}"
            )
        return cls(
            hash_multiplier("split", *salts), 0, int((1 - train_fraction) * HASH_RANGE)
        )

    @classmethod
    def folds(cls, n_folds: int) -> list[Self]:
        """Create equal-sized cross-validation folds that hold out each row exactly once."""
        edges = [HASH_RANGE * fold // n_folds for fold in range(n_folds + 1)]
        return [
            cls(hash_multiplier("folds"), start, stop)
            for start, stop in zip(edges, edges[1:])
        ]

    def is_test(self, hash_column: str = "ticket") -> Column:
        """Return whether a row is in the test set."""
        hash_expr = f"({hash_column} * {self.factor}) & {HASH_RANGE - 1}"
        return expr(f"({hash_expr}) BETWEEN {self.start} AND {self.stop - 1}")

    def test_mask(self, key_hashes: np.ndarray) -> np.ndarray:
        """Evaluate `is_test` on a NumPy array of key hashes."""
        hashes = multiplicative_hash(key_hashes, self.factor)
        return (
            (hashes >= self.start) & (hashes < self.stop)
            if self.start
            else hashes < self.stop
        )
