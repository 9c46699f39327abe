"""Helpers for columns of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column, zero: bool = True) -> Column:
    """Whether a vector is there, not empty, and holds finite numbers only; with
    ``zero`` false, also one that isn't 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vector.isNotNull() & (F.size(vector) > 0) & finite
    return F.coalesce(good if zero else good & F.exists(vector, lambda x: x != 0), F.lit(False))


def of_one_length(rows: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """The rows whose vectors have the most frequent length (the greater of
    equally frequent ones), and that length; 0 without rows."""
    sizes = rows.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    length = sizes["size"] if sizes else 0
    return rows.where(F.size(vector) == length), length


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """A column of vectors of one length as rows of float64 numbers."""
    return np.asarray(column.flatten(), np.float64).reshape(-1, length)
