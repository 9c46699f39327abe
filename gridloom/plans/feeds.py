"""Feed pipelines: each turns one landed feed into an hourly series per key.

Every pipeline takes an explicit ``as_of`` (one per run), so a run that
crosses an hour still sees one consistent clock. Series are keyed by the
feed's natural key (area, location, region, station, ticker) and mapped to
sites only when the feature tables are joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gridloom.functions.time import (FEATURE_CLOCK, MARKET_TZ, day_window,
                                     floor_hour, floor_hour_ntz, format_timestamp,
                                     local_day, strip_zone, ts_literal, utc)
from gridloom.operators.dedup import keep_first
from gridloom.operators.fill import (fill_forward_then_backward, hourly_spine,
                                     reindex_to_spine)
from gridloom.operators.series import (drop_incomplete, hourly_mean, label_past,
                                       priority_union, union_by_name)
from gridloom.schemas import WEATHER_MEASURES
from gridloom.sources.feeds import latest_by_publication, nan_as_null
from gridloom.sources.prices import (day_ahead_rows, first_day_needed, latest_delivery_day,
                                     text_day_prefilter, valid_realtime,
                                     with_interval_start)
from gridloom.sources.weather import flatten_hours, latest_requests

DEFAULT_AS_OF = utc("2024-11-12T20:30:00Z")
EQUITY_TZ = "America/New_York"
PRICE_SOURCES = {1: "realtime", 2: "day_ahead", 3: "day_ahead_latest"}


def load_feed(raw: DataFrame, as_of: dt.datetime, tz: str = MARKET_TZ,
              days: int = 6) -> DataFrame:
    """Hourly zone (``coast``) and system load per area from the newest
    vintage published by ``as_of``.

    Window: local midnight of the day before ``as_of``'s local date, for
    ``days`` days, half-open. Values are copied, never averaged; hours whose
    newest vintage lacks ``coast`` or ``system_total`` are dropped (no fall
    back to older vintages). Columns: ``area, date, coast, system_total,
    is_past``.
    """
    start, end = day_window(as_of, tz, back=1, ahead=days - 2)
    cols = raw.select("area", "interval_start_utc", "publish_time_utc", "coast", "system_total")
    latest = latest_by_publication(cols, ["area", "interval_start_utc"], as_of, start, end)
    hourly = drop_incomplete(
        latest.select("area", floor_hour("interval_start_utc").alias("date"),
                      "coast", "system_total"),
        ["coast", "system_total"])
    return label_past(hourly, as_of)


def realtime_hourly(rt_raw: DataFrame, as_of: dt.datetime, tz: str = MARKET_TZ,
                    observation: Observation | None = None) -> DataFrame:
    """Hourly mean real-time price per location for ``as_of``'s local day and
    the day before, up to ``as_of``. All rows count, repeats included; NaN and
    null prices are skipped.

    ``rt_raw`` is either the landed text table, whose day window is applied as
    a text range at the scan before parsing, or the table
    written by :func:`gridloom.sources.prices.ingest_realtime`, partitioned by
    market day, of which only the two days' partitions are read.

    With an ``observation``, the times of the whole landed text table are parsed
    and its field ``unparseable`` receives the number of those that do not: junk
    belongs to no day, so it must be counted before the window applies."""
    start, end = day_window(as_of, tz, back=1, ahead=0)
    if "market_day" in rt_raw.columns:
        # Rows landed by ``ingest_realtime``: prune to the two market-day
        # partitions; their times were parsed at ingestion.
        today = local_day(as_of, tz)
        rows = (rt_raw.where(F.col("market_day").between(
                    F.lit(today - dt.timedelta(days=1)), F.lit(today)))
                .where(F.col("interval_start") <= F.lit(as_of)))
        return (hourly_mean(rows, ["spp"], ["location"], "interval_start", hour="date")
                .withColumnRenamed("spp", "lmp"))
    if observation is None:
        parsed = with_interval_start(text_day_prefilter(rt_raw, "time", start, end))
    else:
        parsed = with_interval_start(rt_raw).observe(
            observation, F.count_if(F.col("interval_start").isNull()).alias("unparseable"))
    rows = valid_realtime(parsed).where(
        (F.col("interval_start") >= F.lit(start))
        & (F.col("interval_start") < F.lit(end))
        & (F.col("interval_start") <= F.lit(as_of)))
    return (hourly_mean(rows, ["spp"], ["location"], "interval_start", hour="date")
            .withColumnRenamed("spp", "lmp"))


def price_curve(rt_raw: DataFrame, da_raw: DataFrame, as_of: dt.datetime,
                tz: str = MARKET_TZ, observation: Observation | None = None,
                since: dt.date | None = None) -> DataFrame:
    """Best available hourly price per location, split at ``as_of``.

    Sources by priority: the real-time hourly mean, else the day-ahead price
    for ``as_of``'s local day, else the location's most recent day-ahead
    delivery day. The first present source wins the whole row, even with a
    null price, so past gaps are filled silently from day-ahead prices;
    ``source`` makes that visible. Columns: ``location, date, lmp, source,
    is_past``.

    With ``since``, day-ahead prices of earlier delivery days are neither read nor
    returned. Without it, the first day needed is looked for in the whole history,
    as a location may have stopped long ago.
    """
    today = local_day(as_of, tz)
    realtime = realtime_hourly(rt_raw, as_of, tz, observation)
    published = day_ahead_rows(da_raw, as_of, since or first_day_needed(da_raw, as_of, today))

    def hourly(df):
        return df.select("location", floor_hour("interval_start").alias("date"),
                         F.col("spp").alias("lmp"))

    day_ahead_today = hourly(published.where(F.col("delivery_date") == F.lit(today)))
    day_ahead_latest = hourly(latest_delivery_day(published))
    curve = priority_union([(1, realtime), (2, day_ahead_today), (3, day_ahead_latest)],
                           ["location", "date"])
    source = F.element_at(
        F.create_map(*[x for r, n in PRICE_SOURCES.items() for x in (F.lit(r), F.lit(n))]),
        F.col("rank"))
    return label_past(curve.withColumn("source", source).drop("rank"), as_of).select(
        "location", "date", "lmp", "source", "is_past")


def renewables_actuals(raw: DataFrame, as_of: dt.datetime, tz: str = FEATURE_CLOCK
                       ) -> DataFrame:
    """Hourly mean wind and solar actuals per region around ``as_of``.

    Window: the local day before ``as_of``'s and that day, half-open. The
    newest publication of each interval counts; means are taken first, then
    hours missing either mean are dropped. Columns: ``region, date,
    actual_wind_mw, actual_solar_mw``.
    """
    start, end = day_window(as_of, tz, back=1, ahead=0)
    latest = latest_by_publication(
        raw.select("region", "interval_start_utc", "publish_time_utc",
                   "actual_wind_mw", "actual_solar_mw"),
        ["region", "interval_start_utc"], as_of, start, end)
    hourly = hourly_mean(latest, ["actual_wind_mw", "actual_solar_mw"], ["region"],
                         "interval_start_utc", hour="date")
    return drop_incomplete(hourly, ["actual_wind_mw", "actual_solar_mw"])


def renewables_forecast(raw: DataFrame, as_of: dt.datetime, tz: str = FEATURE_CLOCK,
                        days: int = 8) -> DataFrame:
    """One wind and solar forecast row per region and hour from the newest
    vintage, for ``days`` local days from ``as_of``'s local day (elapsed
    hours of today included).

    Within an hour the row with the earliest interval start wins whole (a
    half-hour row at :30 loses to the one at :00); values are not averaged,
    and an hour whose winner lacks a value is dropped.
    """
    start, end = day_window(as_of, tz, back=0, ahead=days - 1)
    latest = latest_by_publication(
        raw.select("region", "interval_start_utc", "publish_time_utc",
                   "wind_forecast_mw", "solar_forecast_mw"),
        ["region", "interval_start_utc"], as_of, start, end)
    picked = keep_first(
        latest.select("region", floor_hour("interval_start_utc").alias("date"),
                      "interval_start_utc", "wind_forecast_mw", "solar_forecast_mw"),
        ["region", "date"], ["interval_start_utc"])
    return drop_incomplete(picked.drop("interval_start_utc"),
                           ["wind_forecast_mw", "solar_forecast_mw"])


def renewables_feed(actuals_raw: DataFrame, forecast_raw: DataFrame, as_of: dt.datetime,
                    tz: str = FEATURE_CLOCK) -> DataFrame:
    """Both renewables halves for one ``as_of`` in one table, tagged by
    ``kind`` ('actual' or 'forecast'); shared hours are kept in both."""
    actual = renewables_actuals(actuals_raw, as_of, tz).select(
        "region", "date", F.lit("actual").alias("kind"),
        F.col("actual_wind_mw").alias("wind_mw"), F.col("actual_solar_mw").alias("solar_mw"))
    forecast = renewables_forecast(forecast_raw, as_of, tz).select(
        "region", "date", F.lit("forecast").alias("kind"),
        F.col("wind_forecast_mw").alias("wind_mw"), F.col("solar_forecast_mw").alias("solar_mw"))
    return union_by_name([actual, forecast])


def weather_feed(docs: DataFrame, as_of: dt.datetime, since: dt.datetime | None = None) -> DataFrame:
    """Hourly weather per station from its newest ``yesterday`` and
    ``next7days`` responses at ``as_of``.

    Wall times are localized in the payload's zone (repeated hours dropped,
    skipped ones moved to the end of the gap) and floored to the hour.
    Measures are copied; no de-duplication. Columns: ``station, date``, the
    eleven measures, ``is_past``. With ``since``, responses requested earlier are
    not read, and a station without a later one gives no rows.
    """
    hours = flatten_hours(latest_requests(docs, as_of, since), keep=("station",))
    return label_past(
        hours.where(F.col("date").isNotNull()).select("station", "date", *WEATHER_MEASURES),
        as_of)


def equity_hourly(bars: DataFrame, start: dt.datetime, end: dt.datetime,
                  tz: str = EQUITY_TZ) -> DataFrame:
    """Gap-filled hourly close per ticker on every wall-clock hour from
    ``start`` to ``end`` (naive, in ``tz``), both included.

    A bar is labelled with its floored wall-clock start (a 09:30 bar labels
    09:00); the price of an hour is its bar's close, else the last earlier
    close in the range, else the first later one. The backward part copies
    later values into earlier hours, so use it for display, not for training
    without care. ``date`` is text ``yyyy-MM-dd HH:mm:ss``.
    """
    filled = fill_forward_then_backward(equity_on_spine(bars, start, end, tz),
                                        ["close"], ["ticker"], "date")
    return filled.select("ticker", format_timestamp("date").alias("date"),
                         F.col("close").alias("price"))


def equity_hour_bars(bars: DataFrame, start: dt.datetime, end: dt.datetime,
                     tz: str = EQUITY_TZ) -> DataFrame:
    """One close per ticker and wall-clock hour in ``[start, end]``: the
    earliest bar of the hour (repeats are copies)."""
    lo = start.replace(tzinfo=dt.timezone.utc) - dt.timedelta(days=1)
    hi = end.replace(tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
    hourly = (nan_as_null(bars.select("ticker", "bar_time", "close"))
              .where((F.col("bar_time") >= F.lit(lo)) & (F.col("bar_time") <= F.lit(hi)))
              .withColumn("date", floor_hour_ntz(strip_zone("bar_time", tz)))
              .where((F.col("date") >= ts_literal(start, wall_clock=True))
                     & (F.col("date") <= ts_literal(end, wall_clock=True))))
    return keep_first(hourly, ["ticker", "date"], ["bar_time"]).select("ticker", "date", "close")


def equity_on_spine(bars: DataFrame, start: dt.datetime, end: dt.datetime,
                    tz: str = EQUITY_TZ) -> DataFrame:
    """Every ticker of ``bars`` on the complete hourly spine, ``close`` null
    where no bar exists."""
    tickers = bars.select("ticker").distinct()
    spine = hourly_spine(tickers, start, end, "date", wall_clock=True)
    return reindex_to_spine(equity_hour_bars(bars, start, end, tz), spine, ["ticker", "date"])
