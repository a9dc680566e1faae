"""Utilities for cleaning and sampling embedding DataFrames and converting them to matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exists, forall, size, when
from pyspark.sql.types import FloatType

from loadproof.llm.arrays import flatten_list_array
from loadproof.llm.frames import hash_to_uniform


def deduplicate_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Return one row per ``id``, with ``vector`` set to null unless it is non-zero and all its elements are finite.

    Rows with a null id are dropped. For duplicate ids, the greatest valid vector is kept.
    """
    is_float32 = (
        getattr(df.schema[vector_column].dataType, "elementType", None) == FloatType()
    )
    vector = col(vector_column).cast("array<float>" if is_float32 else "array<double>")
    is_valid = forall(vector, lambda x: F.abs(x) < float("inf")) & exists(
        vector, lambda x: x != 0
    )
    vectors = df.select(
        col(id_column).cast("long").alias("id"), when(is_valid, vector).alias("vector")
    )
    return (
        vectors.where("id IS NOT NULL")
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )


def count_and_sample(vectors: DataFrame, sample_rows: int) -> tuple[int, np.ndarray]:
    """Return the vector count and a deterministic sample of at most ``sample_rows`` vectors.

    The sample is a matrix as wide as the longest input vector.
    """
    row_count, dimension = vectors.agg(count("*"), F.max(size("vector"))).first()
    sample_key = hash_to_uniform("vectors")
    sample = (
        vectors.where(sample_key * row_count < 2 * sample_rows)
        .orderBy(sample_key)
        .limit(sample_rows)
        .select("vector")
    )
    return row_count, to_matrix(sample.toArrow()["vector"], dimension or 1)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padding or truncating them to ``dimension``."""
    values, sizes = flatten_list_array(vectors)
    matrix = np.zeros((len(sizes), sizes.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix[:, :dimension]


def normalize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized rows and their original norms. Zero rows are left unchanged."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / np.where(norms > 0, norms, 1), (norms * max_abs).ravel()


def nearest_orthonormal_matrix(matrix: np.ndarray) -> np.ndarray:
    """Return the nearest matrix with orthonormal rows. For Gaussian input, the result is uniformly distributed."""
    left, _, right = np.linalg.svd(matrix, full_matrices=False)
    return left @ right
