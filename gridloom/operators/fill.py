"""Hourly spines, re-indexing and gap filling.

Fills are running window frames that end at the current row. The backward
fill runs the same running frame over descending time rather than a frame
that ends at ``UNBOUNDED FOLLOWING``, which Spark recomputes for every row.
Each window is partitioned by the series key; callers place a series on a bounded
spine first, so a partition holds one series' hours, whatever the volume of raw
rows behind them. A series too long for one task is filled in stretches of days,
each of which starts from the last value observed before it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.functions.time import ts_literal
from gridloom.operators.stretches import DAYS, stretches_before, with_stretches


def _fill(df: DataFrame, cols: Sequence[str], keys: Sequence[str], t: str, suffix: str,
          days: int | None, forward: bool) -> DataFrame:
    order = F.col(t).asc() if forward else F.col(t).desc()

    def last_seen(c: str, parts: Sequence[str]) -> Column:
        return F.last(F.col(c), ignorenulls=True).over(
            Window.partitionBy(*parts).orderBy(order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))

    if keys and days is None:
        return df.withColumns({c + suffix: last_seen(c, keys) for c in cols})
    rows = with_stretches(df, keys, t, days or DAYS)
    nearest = F.max if forward else F.min
    edges = rows.groupBy("_stretch").agg(*[
        nearest(F.when(F.col(c).isNotNull(), F.struct(F.col(t).alias("t"), F.col(c).alias("value"))))["value"].alias(c)
        for c in cols])
    carried = edges.select("_stretch", *[
        F.last(F.col(c), ignorenulls=True).over(stretches_before(keys, forward)).alias(f"_carried_{c}")
        for c in cols])
    return (rows.join(carried, "_stretch")
            .withColumns({c + suffix: F.coalesce(last_seen(c, ["_stretch"]), F.col(f"_carried_{c}"))
                          for c in cols})
            .drop("_stretch", *[f"_carried_{c}" for c in cols]))


def forward_fill(df: DataFrame, cols: Sequence[str], keys: Sequence[str], t: str,
                 suffix: str = "", days: int | None = None) -> DataFrame:
    """Carry each column's last observed value forward without limit.

    Observed values never change and a leading gap stays null. With a
    ``suffix`` the filled values go to new columns ``c + suffix``.

    One task fills a whole series. For series too long for that, ``days`` cuts
    them into stretches of so many days with the same result. Without ``keys``
    the table is one series, and is always cut.
    """
    return _fill(df, cols, keys, t, suffix, days, forward=True)


def backward_fill(df: DataFrame, cols: Sequence[str], keys: Sequence[str], t: str,
                  suffix: str = "", days: int | None = None) -> DataFrame:
    """Fill each column from its next observed value; a trailing gap stays null.
    ``days`` works as in :func:`forward_fill`."""
    return _fill(df, cols, keys, t, suffix, days, forward=False)


def fill_forward_then_backward(df: DataFrame, cols: Sequence[str], keys: Sequence[str],
                               t: str, days: int | None = None) -> DataFrame:
    """Observed value, else the last earlier one, else the first later one."""
    if keys and days is None:
        # An hour without an earlier value lies before the first one of its series, so both
        # fills read the hours in the same order and need no second sort.
        hours = Window.partitionBy(*keys).orderBy(F.col(t).asc())
        so_far = hours.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        whole = hours.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        return df.withColumns({c: F.coalesce(F.last(F.col(c), ignorenulls=True).over(so_far),
                                             F.first(F.col(c), ignorenulls=True).over(whole)) for c in cols})
    filled = forward_fill(df, cols, keys, t, suffix="__ff", days=days)
    filled = backward_fill(filled, cols, keys, t, suffix="__bf", days=days)
    return filled.withColumns({
        c: F.coalesce(F.col(c + "__ff"), F.col(c + "__bf")) for c in cols
    }).drop(*[c + s for c in cols for s in ("__ff", "__bf")])


def hourly_spine(series: DataFrame, start: dt.datetime, end: dt.datetime,
                 t: str = "date", wall_clock: bool = False) -> DataFrame:
    """Every hour from ``start`` to ``end``, both included, for each row of
    ``series`` (one row per series key). ``start`` after ``end`` gives no rows.

    The spine is generated in two steps, days then hours, so no single array
    holds more than 24 hours however long the range is, and Spark can spread
    the days of one series over tasks. ``wall_clock=True`` makes zone-less
    hours (``TIMESTAMP_NTZ``) from naive datetimes.
    """
    kind = "timestamp_ntz" if wall_clock else "timestamp"
    if start > end:
        return series.where(F.lit(False)).withColumn(t, F.lit(None).cast(kind))
    lo = ts_literal(start, wall_clock).cast(kind)
    hi = ts_literal(end, wall_clock).cast(kind)
    day = F.expr("INTERVAL 1 DAY")
    hour = F.expr("INTERVAL 1 HOUR")
    n_days = (end - start).days
    days = series.withColumn(
        "_day", F.explode(F.sequence(F.lit(0), F.lit(n_days))))
    day_start = lo + F.make_dt_interval(F.col("_day"))
    day_end = F.least(day_start + day - hour, hi)
    return (days.withColumn(t, F.explode(F.sequence(day_start, day_end, hour)))
                .drop("_day"))


def reindex_to_spine(df: DataFrame, spine: DataFrame, on: Sequence[str],
                     check_unique: bool = False) -> DataFrame:
    """One row per spine row with the matching values, null where absent.

    Rows of ``df`` off the spine are dropped. ``df`` must be unique on ``on``;
    ``check_unique`` verifies that first and raises on a repeated key.
    """
    if check_unique:
        from gridloom.operators.series import assert_unique
        assert_unique(df, on, "reindexed frame")
    return spine.join(df, list(on), "left")
