"""Vectors of floats as integers, for exact arithmetic on them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether ``vector`` is there and all its components are finite numbers."""
    return vector.isNotNull() & ~F.exists(
        vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))


def longest(vectors: DataFrame, column: str) -> int:
    """The number of components of the longest vector, 0 for an empty table."""
    return vectors.agg(F.max(F.size(column))).first()[0] or 0


def integers(vectors: pa.Array, scale: int, width: int, bound: int) -> np.ndarray:
    """``floor(scale * x)`` of every component, one row of ``width`` for each vector.

    Shorter vectors end in zeros; integers beyond ``bound`` are taken as ``bound``.
    """
    out = np.zeros((len(vectors), width))
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.clip(np.floor(out * scale), -bound, bound).astype("int64")
