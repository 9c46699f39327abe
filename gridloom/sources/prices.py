"""Real-time and day-ahead settlement point prices.

Landed rows carry their interval start as text with an offset (about 1 % as
UTC text with ``Z``) plus some junk. Times are parsed strictly per row; rows
whose time does not parse are quarantined with their raw values and a reason.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.time import (MARKET_TZ, local_date, nan_to_null,
                                     parse_offset_timestamp)
from gridloom.operators.dedup import keep_last
from gridloom.schemas import RT_LANDED

REALTIME_MARKET = "real_time_15_min"
DAY_AHEAD_MARKET = "day_ahead_hourly"
LOCATION_TYPES = ["trading hub", "resource node", "load zone", "load zone dc tie"]


def _folded(c: str) -> Column:
    return F.lower(F.trim(F.col(c)))


def text_day_prefilter(df: DataFrame, text_col: str, start: dt.datetime,
                       end: dt.datetime) -> DataFrame:
    """Cheap superset filter on time text before it is parsed.

    Every valid text starts with its local or UTC date, and offsets in use are
    within a day of UTC, so the date prefix of a row inside ``[start, end)``
    lies between ``start - 1 day`` and ``end + 1 day``. The comparison is on
    the raw column, so Parquet skips row groups by their min/max statistics.
    The exact filter on the parsed instant follows.
    """
    lo = (start - dt.timedelta(days=1)).date().isoformat()
    hi = (end + dt.timedelta(days=2)).date().isoformat()
    return df.where((F.col(text_col) >= F.lit(lo)) & (F.col(text_col) < F.lit(hi)))


def with_interval_start(raw: DataFrame) -> DataFrame:
    """Add ``interval_start``: the instant of ``time``, null when it does not
    parse as an ISO-8601 date-time with an offset or Z."""
    return raw.withColumn("interval_start", parse_offset_timestamp("time"))


def realtime_rows(raw: DataFrame) -> DataFrame:
    """Valid real-time rows: parsed ``interval_start``, real-time market,
    ``location_type`` trimmed and case-folded, NaN prices as null.
    Repeats and corrections are kept."""
    return valid_realtime(with_interval_start(raw))


def valid_realtime(parsed: DataFrame) -> DataFrame:
    """:func:`realtime_rows` over rows that already carry ``interval_start``."""
    return realtime_market_rows(parsed).where(F.col("interval_start").isNotNull())


def realtime_market_rows(parsed: DataFrame) -> DataFrame:
    """Real-time market rows, normalized, keeping rows whose time did not
    parse (``interval_start`` null) for consumers that drop them after an
    aggregate and so parse each row once."""
    return (parsed
            .where(_folded("market") == REALTIME_MARKET)
            .select("interval_start", "location",
                    _folded("location_type").alias("location_type"),
                    "hub", nan_to_null("spp").alias("spp")))


def _quarantine_reason() -> Column:
    """Why a row with its ``interval_start`` is not a valid real-time row, or null."""
    return (F.when(F.col("interval_start").isNull(), F.lit("unparseable time"))
            .when(F.coalesce(_folded("market") != REALTIME_MARKET, F.lit(True)), F.lit("unexpected market")))


def realtime_quarantine(raw: DataFrame) -> DataFrame:
    """Rows kept out of :func:`realtime_rows`, with their raw values and why."""
    return (with_interval_start(raw).withColumn("reason", _quarantine_reason())
                  .where(F.col("reason").isNotNull())
                  .drop("interval_start"))


def realtime_window(raw: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Valid real-time rows with ``start <= interval_start < end``; the day
    bounds are pushed to the scan as a text range before any parsing."""
    rows = realtime_rows(text_day_prefilter(raw, "time", start, end))
    return rows.where((F.col("interval_start") >= F.lit(start))
                      & (F.col("interval_start") < F.lit(end)))


def ingest_realtime(raw: DataFrame, out_path: str, tz: str = MARKET_TZ) -> int:
    """Land a real-time feed as a new table, parsing it once.

    Valid rows are partitioned by market-local day. Rows kept out of them go to
    the partition without a day, with their raw values and a reason. Read the two
    with :func:`landed_rows` and :func:`landed_quarantine`. Returns the number of
    quarantined rows, counted by the write.

    Rows gather by day before the write, so the files of a day don't multiply
    with the input's splits; adaptive execution divides a large day among tasks.
    """
    reason = _quarantine_reason()
    rows = (with_interval_start(raw)
            .select(F.struct(*raw.columns).alias("raw"), reason.alias("reason"), "interval_start", "location",
                    _folded("location_type").alias("location_type"), "hub", nan_to_null("spp").alias("spp")))
    valid = F.col("reason").isNull()
    seen = Observation()
    (rows.observe(seen, F.count("reason").alias("quarantined"))
         .withColumn("raw", F.when(~valid, F.col("raw")))
         .withColumn("market_day", F.when(valid, local_date("interval_start", tz)))
         .hint("rebalance", F.col("market_day"))
         .write.partitionBy("market_day").parquet(out_path))
    try:
        return seen.get["quarantined"]
    except Exception:  # An empty input may be planned away, and nothing observed.
        return landed_quarantine(raw.sparkSession, out_path).count()


def landed_rows(spark: SparkSession, path: str) -> DataFrame:
    """The valid rows of a table written by :func:`ingest_realtime`."""
    table = spark.read.schema(RT_LANDED).parquet(path)
    return table.where(F.col("market_day").isNotNull()).drop("raw", "reason")


def landed_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined rows of a table written by :func:`ingest_realtime`."""
    table = spark.read.schema(RT_LANDED).parquet(path)
    return table.where(F.col("market_day").isNull()).select("raw.*", "reason")


def day_ahead_rows(raw: DataFrame, as_of=None, delivery_from: dt.date | None = None,
                   delivery_to: dt.date | None = None) -> DataFrame:
    """Day-ahead rows published by ``as_of``, one per location and hour.

    The delivery-day bounds are a partition filter on ``delivery_date``; the
    publication cut reaches the scan as well. Per ``(location,
    interval_start)`` the newest publication wins; rows equal there are copies.
    """
    df = raw
    if as_of is not None:
        df = df.where(F.col("publish_time_utc") <= F.lit(as_of))
    if delivery_from is not None:
        df = df.where(F.col("delivery_date") >= F.lit(delivery_from))
    if delivery_to is not None:
        df = df.where(F.col("delivery_date") <= F.lit(delivery_to))
    parsed = (with_interval_start(df)
              .where(F.col("interval_start").isNotNull())
              .select("location", "interval_start", "delivery_date", "publish_time_utc",
                      nan_to_null("spp").alias("spp")))
    return keep_last(parsed, ["location", "interval_start"], ["publish_time_utc"])


def first_day_needed(raw: DataFrame, as_of, day: dt.date | None = None) -> dt.date | None:
    """The earliest delivery day that holds a location's newest one, or ``day``
    if that is earlier. Runs a query at once, so that the day bounds later scans
    as a plain value; it reads no prices and groups by location only."""
    usable = with_interval_start(raw.where(F.col("publish_time_utc") <= F.lit(as_of))).where("interval_start is not null")
    newest = usable.groupBy("location").agg(F.max("delivery_date").alias("newest"))
    return newest.agg(F.least(F.min("newest"), F.lit(day).cast("date"))).first()[0]


def latest_delivery_day(day_ahead: DataFrame, keys: Sequence[str] = ("location",)) -> DataFrame:
    """Per location, or other ``keys``, the rows of the most recent delivery day.

    The per-location maximum is a small aggregate joined back; its size grows
    with the number of locations only, so Spark broadcasts it when it is small
    and falls back to a shuffle join when it is not.
    """
    newest = day_ahead.groupBy(*keys).agg(F.max("delivery_date").alias("_newest"))
    return (day_ahead.join(newest, list(keys))
                     .where(F.col("delivery_date") == F.col("_newest"))
                     .drop("_newest"))
