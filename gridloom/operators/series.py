"""Hourly series operators: aggregation, splits, windows, unions and joins.

A series is a ``DataFrame`` with grain ``(*keys, t)``. ``keys=()`` is a single
series.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.time import floor_hour, nan_to_null
from gridloom.operators.dedup import keep_first


def hourly_mean(df: DataFrame, values: Sequence[str], keys: Sequence[str], t: str,
                hour: str = "date", count_as: str | None = None) -> DataFrame:
    """Unweighted mean of each value per series and hour.

    Rows without a time are dropped, NaN and null values are skipped per
    column (a group with none gives null), and hours without rows are not
    emitted. ``count_as`` adds the number of rows of each group, repeats
    included. Partial aggregation runs before the shuffle, so a hot series
    costs one partial row per task and hour.
    """
    aggs = [F.avg(nan_to_null(v)).alias(v) for v in values]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    # Rows without a time form one group per series, dropped after the
    # aggregate, so a computed time column is evaluated once per row.
    return (df.groupBy(*keys, floor_hour(t).alias(hour))
              .agg(*aggs)
              .where(F.col(hour).isNotNull()))


def label_past(df: DataFrame, as_of, t: str = "date", name: str = "is_past") -> DataFrame:
    """Flag rows at or before ``as_of``; a null time gives a null flag."""
    return df.withColumn(name, F.col(t) <= F.lit(as_of))


def split_at(df: DataFrame, as_of, t: str = "date") -> tuple[DataFrame, DataFrame]:
    """``(past, future)``: ``t <= as_of`` and ``t > as_of``. A row without a
    time is in neither half. Both halves are filters over one plan."""
    return (df.where(F.col(t) <= F.lit(as_of)), df.where(F.col(t) > F.lit(as_of)))


def between_half_open(df: DataFrame, t: str, start, end) -> DataFrame:
    """Rows with ``start <= t < end``; literal bounds reach the scan."""
    return df.where((F.col(t) >= F.lit(start)) & (F.col(t) < F.lit(end)))


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Bag union by column name; columns absent from a frame become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def priority_union(frames: Sequence[tuple[int, DataFrame]], keys: Sequence[str],
                   rank: str = "rank") -> DataFrame:
    """Merge sources so each key takes the whole row of its best-ranked source.

    ``frames`` pairs a rank (smaller wins) with a frame. Values are never
    combined: a winning row with null values still wins. The rank is kept as a
    column.
    """
    tagged = [df.withColumn(rank, F.lit(r).cast("int")) for r, df in frames]
    return keep_first(union_by_name(tagged), keys, [rank])


def assert_unique(df: DataFrame, keys: Sequence[str], name: str = "frame") -> DataFrame:
    """Raise ``ValueError`` if two rows of ``df`` share ``keys``; returns
    ``df``. One aggregate over the keys, run eagerly."""
    repeated = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
                  .where(F.col("_n") > 1).limit(1).collect())
    if repeated:
        sample = {k: repeated[0][k] for k in keys}
        raise ValueError(f"{name} repeats key {sample}")
    return df


def align_feeds(frames: Sequence[DataFrame], on: Sequence[str],
                check_unique: bool = False) -> DataFrame:
    """Inner-join hourly feeds on ``on``: a key missing from any feed is lost
    and repeated keys multiply, unless ``check_unique`` asks to fail on them
    first. Every join is on the same keys, so the exchanges line up and each
    feed is shuffled once."""
    if check_unique:
        frames = [assert_unique(f, on, f"feed {i}") for i, f in enumerate(frames)]
    return reduce(lambda a, b: a.join(b, list(on), "inner"), frames)


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows where any of ``columns`` (default: all) is null or NaN.
    Infinite values are kept."""
    return df.na.drop("any", subset=list(columns) if columns else None)
