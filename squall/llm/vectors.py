"""Embedding vectors: which can be used, and how they get from Arrow to NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers. Never null."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) != F.lit(float("inf"))))
    return F.coalesce(good & (F.size(vector) > 0), F.lit(False))


def of_common_length(rows: DataFrame, column: str) -> DataFrame:
    """The rows whose vectors have the length that most have; the greater one of two equally frequent ones."""
    lengths = rows.groupBy(F.size(column).alias("length")).count()
    most = lengths.agg(F.max(F.struct("count", "length"))["length"]).first()[0]
    return rows.where(F.size(column) == F.lit(most))


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Rows of a matrix as an Arrow array of lists."""
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * np.int32(matrix.shape[1])
    return pa.ListArray.from_arrays(ends, pa.array(np.ascontiguousarray(matrix).ravel()))
