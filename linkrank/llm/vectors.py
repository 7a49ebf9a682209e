"""Shared steps of the vector operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_whole(vector: Column) -> Column:
    """True for a vector with at least one component, none of them null or non-finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The rows of a list column, all of one length, as doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def principal_axes(vectors: DataFrame, column: str, max_rows: int = 4096) -> dict[int, np.ndarray]:
    """For each vector length, an orthonormal basis that puts the most weight on the leading places.

    The axes come from at most ``max_rows`` vectors, those with the least hashes.  Any basis gives right results; a
    length that the sample lacks needs none.
    """
    rows = vectors.select(column).orderBy(F.xxhash64(column)).limit(max_rows).collect()
    by_size: dict[int, list] = {}
    for (vector,) in rows:
        by_size.setdefault(len(vector), []).append(vector)
    axes = {}
    for size, found in by_size.items():
        x = np.array(found, float)
        axes[size] = np.linalg.eigh(x.T @ x)[1][:, ::-1]
    return axes


def rotate(x: np.ndarray, axes: dict[int, np.ndarray]) -> np.ndarray:
    return x @ axes[x.shape[1]] if x.shape[1] in axes else x
