"""Helpers for embedding vector columns in Spark and Arrow."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_contains, array_max, array_min


def is_finite(vector: Column) -> Column:
    """Return true if the vector is non-empty and all its elements are finite; otherwise false or null."""
    # The NaN check also rejects null elements, since array_contains then returns null instead of false.
    return (
        ~array_contains(vector, math.nan)
        & (array_max(vector) < math.inf)
        & (array_min(vector) > -math.inf)
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
