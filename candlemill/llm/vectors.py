"""Helpers for embeddings stored as DataFrames (``vec_id``, ``embedding``) and as NumPy matrices within tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, forall, lit, size

from candlemill.llm.arrays import lengths_to_offsets


def is_valid_vector() -> Column:
    """Return a predicate for rows with an id and a non-null, non-zero vector with no null or non-finite components."""
    all_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    any_nonzero = exists("embedding", lambda value: value != 0)
    return coalesce(col("vec_id").isNotNull() & all_finite & any_nonzero, lit(False))


def get_count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimension."""
    count, dimension = vectors.agg(F.count("*"), F.max(size("embedding"))).first()
    return count, dimension or 1


def to_scaled_matrix(column: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix, scaling each by a power of two so squares cannot overflow."""
    lengths = pc.list_value_length(column).to_numpy()
    matrix = np.zeros((len(lengths), dimension))
    matrix[np.arange(dimension) < lengths[:, None]] = pc.list_flatten(column).to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def l2_normalise(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def rowwise_cosine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise cosine similarity. Unlike a matrix product, rounding does not depend on row position."""
    return (left * right).sum(axis=1) / np.sqrt(
        (left * left).sum(axis=1) * (right * right).sum(axis=1)
    )


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )
