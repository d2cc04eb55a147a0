"""Utilities for embeddings stored as numeric arrays. Shorter vectors are treated as zero-padded."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit

from runcast.llm.arrays import list_array

_MAX_BLOCK_ENTRIES = 1 << 21


def is_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-null and has no null, infinite or NaN elements."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(all_finite, lit(False))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors of up to ``dimension`` finite elements to the rows of a zero-padded float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), dimension))
    matrix[np.arange(dimension) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def matrix_blocks(vectors: pa.Array, dimension: int) -> Iterator[np.ndarray]:
    """Yield the output of `as_matrix` in blocks of bounded size."""
    step = _MAX_BLOCK_ENTRIES // max(dimension, 1) + 1
    return (
        as_matrix(vectors[start : start + step], dimension)
        for start in range(0, len(vectors), step)
    )


def as_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list array."""
    return list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two so its largest magnitude is near 1, preserving cosines and avoiding overflow."""
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
