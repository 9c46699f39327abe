"""Typed ingestion of the load forecast, renewables and equity feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridloom.functions.time import nan_to_null, strip_zone, ts_literal
from gridloom.operators.dedup import latest_vintage, one_per_key


def nan_as_null(df: DataFrame) -> DataFrame:
    """Every double column with NaN turned into null (missing means skip it)."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    return df.withColumns({c: nan_to_null(c) for c in doubles})


def load_forecast_checked(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)`` rows of the load forecast.

    A row is valid when ``publish_time_utc`` is set and ``interval_end_utc``
    is null or exactly one hour after ``interval_start_utc``. Valid rows are
    unchanged apart from NaN becoming null; exact repeats stay.
    """
    df = nan_as_null(raw)
    end_ok = (F.col("interval_end_utc").isNull()
              | (F.col("interval_end_utc")
                 == F.col("interval_start_utc") + F.expr("INTERVAL 1 HOUR")))
    ok = F.col("publish_time_utc").isNotNull() & F.coalesce(end_ok, F.lit(False))
    reason = (F.when(F.col("publish_time_utc").isNull(), F.lit("missing publish time"))
              .otherwise(F.lit("bad interval bounds")))
    return df.where(ok), df.where(~ok).withColumn("reason", reason)


def latest_by_publication(raw: DataFrame, keys: list[str], as_of=None,
                          start: dt.datetime | None = None,
                          end: dt.datetime | None = None) -> DataFrame:
    """Newest publication per key among rows published by ``as_of``, NaN as
    null, optionally limited to ``start <= interval_start_utc < end``.

    The window and the publication cut are plain comparisons on raw columns,
    so both are pushed to the Parquet scan.
    """
    df = raw
    if start is not None:
        df = df.where(F.col("interval_start_utc") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("interval_start_utc") < F.lit(end))
    return latest_vintage(nan_as_null(df), keys, "publish_time_utc", as_of)


def equity_bars_in_range(raw: DataFrame, start: dt.datetime, end: dt.datetime,
                         tz: str = "America/New_York") -> DataFrame:
    """Bars whose wall-clock time in ``tz`` lies in ``[start, end]`` (naive
    datetimes), one row per ``(ticker, bar_time)``: repeats are copies.

    A one-day margin on the instant reaches the scan; the exact test is on the
    wall clock.
    """
    lo = start.replace(tzinfo=dt.timezone.utc) - dt.timedelta(days=1)
    hi = end.replace(tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
    wall = strip_zone("bar_time", tz)
    df = (raw.where((F.col("bar_time") >= F.lit(lo)) & (F.col("bar_time") <= F.lit(hi)))
             .where((wall >= ts_literal(start, wall_clock=True))
                    & (wall <= ts_literal(end, wall_clock=True)))
             .select("ticker", "bar_time", nan_to_null("close").alias("close"), "volume"))
    return one_per_key(df, ["ticker", "bar_time"])
