"""Ordered de-duplication: keep one whole row per key by an explicit order.

Row order in a landed file carries no meaning, so "first" and "last" are
always defined by order columns. Each operator is a single grouped ``min`` or
``max`` over a struct that starts with the order columns and ends with the
rest of the row. That is one aggregate with map-side partial aggregation, so a
key holding a third of all rows is reduced inside each task before the shuffle,
and ties are broken deterministically by the row's own values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence, take_max: bool) -> DataFrame:
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(
        *[_as_col(o).alias(f"o{i}") for i, o in enumerate(order)],
        F.struct(*[F.col(c) for c in others]).alias("row"),
    )
    agg = F.max(packed) if take_max else F.min(packed)
    picked = df.groupBy(*keys).agg(agg.alias("_pick"))
    return picked.select(*[
        F.col(c) if c in keys else F.col("_pick.row").getField(c).alias(c)
        for c in df.columns
    ])


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """The whole row with the smallest ``order`` per key."""
    return _pick(df, keys, order, take_max=False)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """The whole row with the greatest ``order`` per key."""
    return _pick(df, keys, order, take_max=True)


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key; which of several rows sharing a key is kept is
    deterministic (the smallest by value), so reruns keep the same row."""
    return _pick(df, keys, [], take_max=False)


def latest_vintage(df: DataFrame, keys: Sequence[str], published: str,
                   as_of=None) -> DataFrame:
    """The newest publication of each key among those published by ``as_of``.

    Late-arriving vintages count by their publication time, not by the
    position at which they landed.
    """
    if as_of is not None:
        df = df.where(F.col(published) <= F.lit(as_of))
    return keep_last(df, keys, [published])
