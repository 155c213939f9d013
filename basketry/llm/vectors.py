"""Columns of vectors as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, column: str) -> DataFrame:
    """Rows whose vector can be compared: not null or zero, every component finite, cast to doubles."""
    vector = F.col(column).cast("array<double>")
    finite: Column = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return rows.withColumn(column, vector).where(F.coalesce(finite & F.exists(column, lambda v: v != 0), F.lit(False)))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors without nulls as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def rotation(size: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same for the same seed."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))
