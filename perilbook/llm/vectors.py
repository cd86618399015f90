"""Helpers for validating embeddings and converting them to matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_MIN_ROWS_PER_TASK = 2048


def is_valid_vector(vector_col: str) -> Column:
    """Return whether a vector is non-null, non-zero and has only finite, non-null components."""
    min_value = F.array_min(vector_col)
    max_value = F.array_max(vector_col)
    # Spark orders NaN above infinity, so the upper bound excludes both.
    is_finite = (min_value > float("-inf")) & (max_value < float("inf"))
    has_no_nulls = ~F.exists(vector_col, F.isnull)
    return F.coalesce(
        is_finite & has_no_nulls & ((min_value != 0) | (max_value != 0)), F.lit(False)
    )


def group_indices_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> dict[int, np.ndarray]:
    """Map each dimension to the ascending indices of the vectors with that dimension."""
    dims = np.asarray(pc.list_value_length(vectors))
    order = np.argsort(dims, kind="stable")
    distinct_dims, group_starts = np.unique(dims[order], return_index=True)
    return dict(zip(distinct_dims.tolist(), np.split(order, group_starts[1:])))


def project(vectors: pa.Array, matrix: np.ndarray) -> np.ndarray:
    """Project vectors of mixed dimensions, multiplying each by ``matrix[:dim]``."""
    projected = np.empty((len(vectors), matrix.shape[1]))
    for dim, indices in group_indices_by_dimension(vectors).items():
        projected[indices] = as_matrix(vectors.take(indices)) @ matrix[:dim]
    return projected


def choose_rows_per_task(spark: SparkSession, total_rows: int, max_rows: int) -> int:
    """Choose how many of the ``total_rows`` vectors each task holds, capped at ``max_rows``.

    Larger tasks replicate fewer vectors, but there must be enough tasks to keep the cluster busy.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(max_rows, max(total_rows // num_partitions, _MIN_ROWS_PER_TASK))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix with one row per vector."""
    values = np.asarray(pc.list_flatten(vectors), np.float64)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norms along the last axis."""
    return np.einsum("...i,...i->...", vectors, vectors)
