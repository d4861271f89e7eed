"""Shared helpers for embedding operators: vector validation, Arrow-to-matrix conversion and random rotations."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, size

from ratehouse.llm import arrays

IS_USABLE = """vec_id IS NOT NULL
    AND forall(embedding, x -> coalesce(abs(x) < double('inf'), false))
    AND exists(embedding, x -> x != 0)"""

ROTATION_PASSES = 3


class Vectors(NamedTuple):
    """The valid `rows` (`vec_id`, `embedding`), an upper bound on their `count`, and their `dimension`."""

    rows: DataFrame
    count: int
    dimension: int


def filter_usable_vectors(embeddings: DataFrame) -> Vectors:
    """Keep finite, non-zero vectors that have a non-null id and the table's most common dimension.

    Valid vectors are deduplicated by `vec_id`, keeping the lexicographically smallest.
    """
    valid_df = embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding").where(
        IS_USABLE
    )
    dimension_counts_df = valid_df.groupBy(size("embedding").alias("dimension")).count()
    dimension, count = dimension_counts_df.orderBy(
        desc("count"), "dimension"
    ).first() or (1, 0)
    ranked_df = valid_df.where(size("embedding") == dimension).selectExpr(
        "*", "row_number() OVER (PARTITION BY vec_id ORDER BY embedding) AS repeat"
    )
    return Vectors(ranked_df.where("repeat = 1").drop("repeat"), count, dimension)


def to_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    return arrays.flatten_lists(lists).astype(dtype).reshape(-1, width)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, which must be non-zero. Dividing by the largest component first avoids overflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class Rotations:
    """Pseudo-random rotations in O(d log d) time: three passes of random sign flips and a Walsh-Hadamard transform.

    Vectors are zero-padded to `dimension`, which is a power of two and at least 64.
    """

    def __init__(self, dimension: int, n_rotations: int, seed: int):
        self.dimension = max(1 << (dimension - 1).bit_length(), 64)
        signs = np.random.default_rng(seed).choice(
            [-1.0, 1.0], (ROTATION_PASSES, self.dimension, n_rotations, 1)
        )
        self._scaled_signs = signs / np.sqrt(self.dimension)

    def apply(self, matrix: np.ndarray) -> np.ndarray:
        """Apply every rotation to every row. The result has shape (dimension, rotations, rows) and the input dtype."""
        rotated = np.zeros(
            (self.dimension, self._scaled_signs.shape[2], len(matrix)), matrix.dtype
        )
        rotated[: matrix.shape[1]] = matrix.T[:, None, :]
        for scaled_signs in self._scaled_signs.astype(matrix.dtype):
            rotated *= scaled_signs
            for level in range(self.dimension.bit_length() - 1):
                low, high = rotated.reshape(
                    1 << level, 2, rotated.size >> level + 1
                ).swapaxes(0, 1)
                difference = low - high
                low += high
                high[:] = difference
        return rotated
