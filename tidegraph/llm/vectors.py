"""Vectors of numbers in Arrow batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column | str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(~F.exists(vector, lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == float("inf"))),
                      F.lit(False))


def longest(rows: DataFrame, vector: str) -> int:
    """The most entries that a vector has."""
    return rows.agg(F.max(F.size(vector))).first()[0] or 0


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row per vector; shorter vectors end in zeros."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False)
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(vectors), width), entries.dtype)
    matrix[np.arange(width) < sizes[:, None]] = entries
    return matrix
