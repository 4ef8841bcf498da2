"""Validate embeddings and convert them to NumPy."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, count, desc, lit, nullif, size, sqrt


def squared_norm(vector: Column) -> Column:
    """Return the squared L2 norm as a double, or null if the vector or any element is null."""
    return aggregate(vector.cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x)


def is_valid_vector(vector: Column, dimension: int | None = None) -> Column:
    """Return whether a vector is finite and non-zero, and matches ``dimension`` if given.

    The result may be null instead of false for an invalid vector.
    """
    # Spark orders NaN above infinity.
    has_valid_norm = nullif(squared_norm(vector), lit(0.0)) < float("inf")
    return (
        has_valid_norm
        if dimension is None
        else (size(vector) == dimension) & has_valid_norm
    )


def compute_vector_stats(df: DataFrame, vector: Column) -> tuple[int, int, float]:
    """Return the most common dimension of valid vectors, with its row count and maximum L2 norm."""
    stats = (
        df.where(is_valid_vector(vector))
        .groupBy(size(vector).alias("dimension"))
        .agg(count("*").alias("n"), sqrt(F.max(squared_norm(vector))))
        .orderBy(desc("n"), "dimension")
        .first()
    )
    return tuple(stats or (1, 0, 1.0))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more valid vectors of equal dimension to the rows of a float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
