"""Unbroken runs of missing hours."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def missing_ranges(covered: DataFrame, series: DataFrame, keys: Sequence[str], t: str,
                   start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The longest runs of hours from ``start`` to ``end``, both included, that a
    series lacks: ``keys``, ``first_hour``, ``last_hour`` and ``hours``.

    ``series`` holds the keys of every series; ``covered`` the hours that are there,
    in any order and repetition. A series without any gives the whole span, a
    complete one no row. Gaps lie between neighbouring covered hours, with one just
    outside either end, so missing hours are never generated.
    """
    hour = dt.timedelta(hours=1)
    inside = covered.where((F.col(t) >= F.lit(start)) & (F.col(t) <= F.lit(end))).select(*keys, t).distinct()
    edges = series.select(*keys).distinct().withColumn(t, F.explode(F.array(F.lit(start - hour), F.lit(end + hour))))
    following = F.lead(t).over(Window.partitionBy(*keys).orderBy(t))
    step = F.expr("INTERVAL 1 HOUR")
    gaps = (inside.unionByName(edges).withColumn("_next", following).where(F.col("_next") > F.col(t) + step)
            .select(*keys, (F.col(t) + step).alias("first_hour"), (F.col("_next") - step).alias("last_hour")))
    hours = F.floor((F.unix_seconds("last_hour") - F.unix_seconds("first_hour")) / 3600) + 1
    return gaps.withColumn("hours", hours.cast("bigint"))
