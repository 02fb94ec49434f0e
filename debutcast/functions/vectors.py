"""Dense vector operations on array columns and numpy matrices. All arithmetic is in double precision."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    expr,
    greatest,
    lit,
    log,
    size,
    sqrt,
    try_divide,
    zip_with,
)

from debutcast.functions.measures import is_true


def array_sum(values: Column | str) -> Column:
    """Return the sum of an array's elements."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two vectors of equal length."""
    return array_sum(zip_with(left, right, lambda a, b: a.cast("double") * b))


def norm(vector: Column | str) -> Column:
    """Return the Euclidean (L2) norm."""
    return sqrt(dot(vector, vector))


def cosine(left: Column | str, right: Column | str) -> Column:
    """Return the cosine similarity of two vectors, or null if either is all zeros."""
    return try_divide(dot(left, right), norm(left) * norm(right))


def is_valid_vector(vector: Column | str, dimensions: int) -> Column:
    """Return whether a vector has exactly ``dimensions`` elements, all finite and not all zero."""
    # array_contains returns true for a NaN and null for a null element, so this rejects both.
    is_complete = (size(vector) == dimensions) & ~array_contains(
        vector, lit(float("nan")).cast("float")
    )
    # Neither zero nor infinity has a finite log, so one check covers both and evaluates the maximum only once.
    max_abs = greatest(array_max(vector), -array_min(vector))
    return is_true(is_complete & (log(max_abs) < float("inf")))


def vector_sum(vector: str, dimensions: int, divisor: str = "1") -> Column:
    """Aggregate function: divide column ``vector`` by column ``divisor`` and sum element-wise."""
    sums = ", ".join(f"sum({vector}[{i}] / {divisor})" for i in range(dimensions))
    return expr(f"array({sums})")


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of vectors to a matrix with L2-normalized rows."""
    return normalize_rows(
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert a possibly empty Arrow column of vectors to a matrix."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), dimensions)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one vector per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
