"""The small pretrained classifier stored in the `model_weights` table."""

import hashlib
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from taglens.functions.batches import softmax
from taglens.operators.classification import Scorer
from taglens.sources.scratch import collect_if_small

BYTE_VALUES = 256

# Every task holds the model in memory: about 130 MB of weights at this limit.
MAX_CLASSES = 65_536

# Sums of up to 2^31 numbers with this many significant bits are exact in a double.
EXACT_BITS = 22


def _split_weights_by_precision(weights: np.ndarray) -> list[np.ndarray]:
    """Split weights into high- and low-order parts whose products with byte counts are exact.

    Floating-point rounding in a matrix product depends on the batch shape. Exact products give
    identical images bitwise-identical scores, regardless of batching.
    """
    parts = []
    while weights.any() and len(parts) * EXACT_BITS <= np.finfo(np.float64).nmant:
        scale = 2.0 ** (np.frexp(np.abs(weights).max())[1] - EXACT_BITS)
        parts.append(np.rint(weights / scale) * scale)
        weights = weights - parts[-1]
    return parts


@dataclass(frozen=True)
class ByteModel:
    """Softmax classifier where each logit is a bias plus the mean weight of the image's bytes."""

    classes: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    batch_size: int = 256

    @classmethod
    def from_table(cls, model_weights: DataFrame) -> Self:
        """Load the model from rows of (class_id, bias, weights)."""
        table = collect_if_small(
            model_weights, MAX_CLASSES, 2 * MAX_CLASSES * BYTE_VALUES * 8
        )
        if table is None or not table.num_rows:
            raise ValueError(
                f"The model must have between 1 and {MAX_CLASSES} classes."
            )
        table = table.sort_by("class_id")
        weights = table["weights"].combine_chunks().flatten().to_numpy()
        return cls(
            table["class_id"].to_numpy(),
            table["bias"].to_numpy(),
            weights.reshape(table.num_rows, BYTE_VALUES),
        )

    def load(self) -> Scorer:
        """Return a function that scores a batch of non-empty images by matrix multiplication."""
        parts = _split_weights_by_precision(self.weights.T)

        def score(images: pa.Array) -> np.ndarray:
            contents = (np.frombuffer(image.as_buffer(), np.uint8) for image in images)
            counts = np.array(
                [np.bincount(data, None, BYTE_VALUES) for data in contents], float
            )
            totals = sum(counts @ part for part in parts)
            return softmax(self.biases + totals / counts.sum(axis=1, keepdims=True))

        return score

    def class_ids(self, columns: np.ndarray) -> np.ndarray:
        """Map column indices of the score matrix to class ids."""
        return self.classes[columns]

    def fingerprint(self) -> str:
        """Return a SHA-256 digest of the model's classes, biases and weights."""
        arrays = (self.classes, self.biases, self.weights)
        return hashlib.sha256(b"".join(array.tobytes() for array in arrays)).hexdigest()
