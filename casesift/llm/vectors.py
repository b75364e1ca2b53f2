"""Helpers for embedding columns: validation, quantization and Arrow/NumPy conversion."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_size,
    coalesce,
    floor,
    lit,
    transform,
)

# Fitted models are collected to the driver and broadcast. A square matrix this wide takes 128 MB.
MAX_DIMENSIONS = 4_096


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null with no null, infinite or NaN component. Never returns null.

    These array functions support Spark codegen, whereas ``forall`` is interpreted per element. NaN
    sorts above all other numbers, and ``array_contains`` returns null if it finds no match in an
    array that contains a null.
    """
    components = vector.cast("array<double>")
    is_bounded = coalesce(array_max(components), lit(0.0)) < math.inf
    return coalesce(is_bounded & ~array_contains(components, -math.inf), lit(False))


def quantize(vector: Column, scale: int) -> Column:
    """Multiply each component by ``scale`` and round down to an integer."""
    return transform(vector, lambda x: floor(scale * x.cast("double")))


def max_dimension(vectors: DataFrame, column: str = "vector") -> int:
    """Return the largest vector dimension in a column. Raise if it exceeds ``MAX_DIMENSIONS``."""
    width = vectors.agg(F.max(array_size(column))).first()[0] or 0
    if width > MAX_DIMENSIONS:
        raise ValueError(
            f"a vector has {width} dimensions; the limit is {MAX_DIMENSIONS}"
        )
    return width


def as_matrix(
    vectors: pa.ChunkedArray | pa.Array, width: int, dtype: type = np.int64
) -> np.ndarray:
    """Convert vectors to a matrix with one row each, zero-padded or truncated to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(width, lengths.max(initial=0))), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row; the inverse of ``as_matrix``."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
