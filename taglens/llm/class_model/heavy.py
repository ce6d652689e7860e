"""Sequential exchange clustering for the most frequent (heavy) units.

Moving one heavy unit changes the class bigram counts enough to invalidate moves scored on the old
counts. The number of heavy units is capped, so their counts are bounded in size, like the class
bigram matrix.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from taglens.llm.arrays import compress, decompress
from taglens.llm.class_model.gains import best_classes

HEAVY_UNITS = 2_048
# Batch size when screening for candidate moves, and the number of screening rounds per sweep.
UNITS_PER_SCREEN = 128
N_ROUNDS = 3

# Counts that overflow 32 bits are split across multiple records.
NEIGHBOUR = np.dtype([("unit", "i4"), ("n", "u4")])


@dataclass(frozen=True)
class HeavyUnits:
    """Heavy `units` by descending frequency, with their pairwise bigram counts in `follows`."""

    units: np.ndarray
    follows: np.ndarray

    @classmethod
    def of(cls, listed_df: DataFrame, n_listed: int) -> Self:
        """Build from the (unit, n, after) rows of the listed units."""
        ranked_df = (
            listed_df.filter("unit > 0").select("unit", "n").orderBy(desc("n"), "unit")
        )
        units = ranked_df.limit(HEAVY_UNITS).toArrow()["unit"].to_numpy()
        positions = build_position_index(units, n_listed)

        def build_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                heavy_batch, rows = (
                    batch.filter(positions[batch["unit"].to_numpy()] < len(units)),
                    [],
                )
                for blob in heavy_batch["after"]:
                    after = np.frombuffer(blob.as_buffer(), NEIGHBOUR)
                    rows.append(
                        np.bincount(
                            positions[after["unit"]], after["n"], len(units) + 1
                        )
                    )
                blobs = pa.array([compress(row[:-1]) for row in rows], pa.binary())
                yield pa.record_batch({"unit": heavy_batch["unit"], "row": blobs})

        bigram_counts = np.zeros((len(units), len(units)))
        rows_df = listed_df.select("unit", "after").mapInArrow(
            build_rows, "unit int, row binary"
        )
        for unit, row in rows_df.collect():
            bigram_counts[positions[unit]] = decompress(row, np.float64)
        return cls(units, bigram_counts)

    def exchange(
        self, classes: np.ndarray, bigrams: np.ndarray, profiles: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Greedily reassign heavy units; return the listed units' classes and the class bigrams.

        Each `profiles` row holds a heavy unit's predecessor, successor and self-transition counts.
        """
        bigrams, classes, current = bigrams.copy(), classes.copy(), classes[self.units]
        before, after, n_doubled = (
            *np.hsplit(profiles[:, :-1].copy(), 2),
            profiles[:, -1],
        )

        def find_best_classes(rows: slice) -> np.ndarray:
            return best_classes(
                bigrams, current[rows], before[rows], after[rows], n_doubled[rows]
            )

        def update_counts(idx: int, sign: int) -> None:
            class_id = current[idx]
            bigrams[:, class_id] += sign * before[idx]
            bigrams[class_id] += sign * after[idx]
            bigrams[class_id, class_id] += sign * n_doubled[idx]
            before[:, class_id] += sign * self.follows[idx]
            after[:, class_id] += sign * self.follows[:, idx]

        for start in [*range(0, len(current), UNITS_PER_SCREEN)] * N_ROUNDS:
            chunk = slice(start, start + UNITS_PER_SCREEN)
            for idx in start + np.flatnonzero(
                find_best_classes(chunk) != current[chunk]
            ):
                (target,) = find_best_classes(slice(idx, idx + 1))
                update_counts(idx, -1)
                current[idx] = target
                update_counts(idx, 1)
        classes[self.units] = current
        return classes, bigrams


def build_position_index(units: np.ndarray, n_listed: int) -> np.ndarray:
    """Map each listed unit to its index in `units`.

    Units not in `units`, and a trailing sentinel entry, map to `len(units)`.
    """
    positions = np.full(n_listed + 1, len(units))
    positions[units] = np.arange(len(units))
    return positions
