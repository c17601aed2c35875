"""Reading vector columns into numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str, dim: int | None = None) -> Column:
    """Whether a vector has ``dim`` (by default any number of) finite components, none NULL, and isn't all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == (F.size(vector) if dim is None else dim)) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def vector_dim(df: DataFrame, vector: str) -> int:
    """The most frequent length of the vectors, the smaller one on a tie; 0 without vectors."""
    lengths = df.filter(F.size(vector) > 0).groupBy(F.size(vector).alias("n")).count()
    first = lengths.orderBy(F.desc("count"), "n").first()
    return first["n"] if first else 0


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of equal length as a float64 matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)
