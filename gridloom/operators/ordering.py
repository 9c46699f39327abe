"""Per-series top-n by time and display ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_n(df: DataFrame, n: int, keys: Sequence[str], t: str) -> DataFrame:
    """The ``n`` rows with the smallest ``t`` per series (all if fewer).

    ``row_number() <= n`` lets Spark insert a per-task group limit before the
    shuffle, so at most ``n`` rows per series and task are exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(t).asc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def last_n(df: DataFrame, n: int, keys: Sequence[str], t: str) -> DataFrame:
    """The ``n`` rows with the greatest ``t`` per series (all if fewer)."""
    w = Window.partitionBy(*keys).orderBy(F.col(t).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def sort_by_time(df: DataFrame, t: str = "date", then: Sequence[str] = ()) -> DataFrame:
    """Global order by time ascending with missing times last, then ``then``.

    A range-partitioned sort: use it at output only.
    """
    return df.orderBy(F.col(t).asc_nulls_last(), *[F.col(c).asc() for c in then])
