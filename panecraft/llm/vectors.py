"""Embedding vectors as exact integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components become floor(SCALE * x).
SCALE = 1024
#: Larger components count as this, so that squared distances fit a 64-bit integer.
LARGEST = 1 << 27


def is_usable(vector: str, dims: int | None = None) -> Column:
    """Whether a vector has components (``dims`` of them), none missing, infinite or not a number."""
    size = F.size(vector) == dims if dims else F.size(vector) > 0
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(size & finite, F.lit(False))


def to_integers(values: np.ndarray) -> np.ndarray:
    """Scaled components, rounded down."""
    return np.clip(np.floor(values.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def integer_rows(column: pa.Array, dims: int) -> np.ndarray:
    """A column of usable vectors of one length as a matrix of integers."""
    return to_integers(column.flatten().to_numpy(zero_copy_only=False)).reshape(-1, dims)


def first_vectors(vectors: DataFrame, order: list[Column], vector: str, n: int) -> np.ndarray:
    """The first ``n`` usable vectors by ``order`` as a matrix of integers; equal ones by their components."""
    rows = vectors.orderBy(*order, vector).select(vector).limit(n).collect()
    return to_integers(np.array([r[0] for r in rows], np.float64)) if rows else np.zeros((0, 0), np.int64)
