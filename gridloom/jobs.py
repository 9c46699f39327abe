"""Runnable jobs: each takes a session and the folder of landed tables.

Every job reads the whole landed tables below ``folder`` (``<name>.parquet``),
pins the session to UTC and returns a lazy ``DataFrame``; jobs that maintain
stores write them below the session's shared checkpoint folder and return the
stored result. Parameters default to one fixed run clock of the landed feeds
(``as_of`` 2024-11-12 20:30Z); pass others to run any other clock.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.calendar import with_calendar
from gridloom.functions.time import (MARKET_TZ, combine_date_time, floor_hour,
                                     format_timestamp, local_day, parse_lenient_timestamp,
                                     parse_offset_timestamp, strip_zone, to_wall_clock, utc)
from gridloom.operators.dedup import keep_first, keep_last
from gridloom.operators.fill import (backward_fill, fill_forward_then_backward,
                                     forward_fill, hourly_spine)
from gridloom.operators.ordering import first_n, last_n, sort_by_time
from gridloom.operators.sequences import mean_of_first_feature
from gridloom.operators.profile import null_counts as profile_null_counts
from gridloom.operators.profile import row_counts as profile_row_counts
from gridloom.operators.series import (align_feeds, drop_incomplete, hourly_mean as
                                       series_hourly_mean, priority_union as
                                       series_priority_union, union_by_name)
from gridloom.plans import feeds as feed_plans
from gridloom.plans.features import build_feeds, feature_table_forecast, feature_table_past
from gridloom.session import new_run_dir, shared_dir, use_utc
from gridloom.sources import prices
from gridloom.sources.feeds import (equity_bars_in_range, latest_by_publication,
                                    load_forecast_checked)
from gridloom.sources.tables import Tables
from gridloom.sources.weather import (flatten_hours, invalid_payloads, latest_requests,
                                      payload_summary)

AS_OF = feed_plans.DEFAULT_AS_OF
PREVIOUS_AS_OF = utc("2024-11-11T20:30:00Z")
EQUITY_START = dt.datetime(2024, 11, 4, 0, 0, 0)
EQUITY_END = dt.datetime(2024, 11, 12, 0, 0, 0)
SPINE_START = utc("2024-10-20T00:00:00Z")
SPINE_END = utc("2024-11-16T23:00:00Z")

log = logging.getLogger("gridloom")


def _tables(spark: SparkSession, folder: str) -> Tables:
    use_utc(spark)
    return Tables(spark, folder)


# ---------------------------------------------------------------------------
# Feeds
# ---------------------------------------------------------------------------

def load_feed(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Hourly zone and system load per area, split at ``as_of``."""
    return feed_plans.load_feed(_tables(spark, folder).load_forecast(), as_of)


def price_curve(spark: SparkSession, folder: str, as_of=AS_OF,
                observation: Observation | None = None) -> DataFrame:
    """Best available hourly price per location, split at ``as_of``.

    Real-time rows whose time does not parse are skipped and counted over the
    whole feed. The count goes to the log, from a query on the times alone, so
    that the prices are read for the days needed only. With an ``observation``,
    its field ``unparseable`` receives the count once the result is computed."""
    t = _tables(spark, folder)
    if observation is None:
        times = prices.with_interval_start(t.rt_prices().select("time"))
        log.info("real-time prices skipped for their time: %d", times.where("interval_start is null").count())
    return feed_plans.price_curve(t.rt_prices(), t.da_prices(), as_of,
                                  observation=observation)


def renewables_actuals(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Hourly mean wind and solar actuals per region around ``as_of``."""
    return feed_plans.renewables_actuals(_tables(spark, folder).renew_actuals(), as_of)


def renewables_forecast(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """One wind and solar forecast row per region and hour, eight days ahead."""
    return feed_plans.renewables_forecast(_tables(spark, folder).renew_forecast(), as_of)


def renewables_feed(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Hourly renewables actuals and forecast per region in one table."""
    t = _tables(spark, folder)
    return feed_plans.renewables_feed(t.renew_actuals(), t.renew_forecast(), as_of)


def weather_feed(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Hourly weather per station from its newest responses, split at ``as_of``.

    Responses that are malformed or hold an error give no rows; their number goes
    to the log."""
    docs = _tables(spark, folder).weather_docs()
    log.info("weather responses without usable hours: %d", invalid_payloads(latest_requests(docs, as_of)).count())
    return feed_plans.weather_feed(docs, as_of)


def equity_hourly(spark: SparkSession, folder: str, start=EQUITY_START,
                  end=EQUITY_END) -> DataFrame:
    """Gap-filled hourly close per ticker on every wall-clock hour of a range."""
    return feed_plans.equity_hourly(_tables(spark, folder).equity_bars(), start, end)


def past_feature_table(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Past feature table: load, price, renewables actuals and weather per site."""
    return feature_table_past(build_feeds(_tables(spark, folder), as_of))


def forecast_feature_table(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Forecast feature table: load, price, renewables forecast and weather per site."""
    return feature_table_forecast(build_feeds(_tables(spark, folder), as_of))


# ---------------------------------------------------------------------------
# Ingestion
# ---------------------------------------------------------------------------

def ingest_realtime_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Land valid real-time rows by market day, quarantine unparseable ones,
    and return the landed rows."""
    t = _tables(spark, folder)
    run = new_run_dir(spark, "ingest-realtime")
    quarantined = prices.ingest_realtime(t.rt_prices(), f"{run}/rows")
    log.info("real-time ingest quarantined %d rows", quarantined)
    return (prices.landed_rows(spark, f"{run}/rows")
            .select("interval_start", "location", "location_type", "hub", "spp"))


def ingest_day_ahead_prices(spark: SparkSession, folder: str, as_of=AS_OF,
                            delivery_date: dt.date | None = None) -> DataFrame:
    """Day-ahead prices published by ``as_of``, newest publication per hour; of one
    delivery day only, if given, without reading the others."""
    return prices.day_ahead_rows(_tables(spark, folder).da_prices(), as_of, delivery_date, delivery_date)


def latest_day_ahead(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Per location, the day-ahead prices of its newest delivery day."""
    raw = _tables(spark, folder).da_prices()
    da = prices.day_ahead_rows(raw, as_of, prices.first_day_needed(raw, as_of))
    return prices.latest_delivery_day(da).select(
        "location", "delivery_date", F.col("interval_start").alias("date"),
        F.col("spp").alias("lmp"))


def ingest_load_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Load forecast rows with valid interval bounds, NaN as null; the others
    are written to a quarantine table."""
    raw = _tables(spark, folder).load_forecast()
    valid, quarantine = load_forecast_checked(raw)
    quarantine.write.mode("overwrite").parquet(f"{new_run_dir(spark, 'load-quarantine')}")
    return valid.select("interval_start_utc", "interval_end_utc", "publish_time_utc",
                        "area", "coast", "system_total")


def ingest_renewables_short_term(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Newest publication of each wind and solar actual by ``as_of``."""
    raw = _tables(spark, folder).renew_actuals().drop("interval_end_utc")
    return latest_by_publication(raw, ["region", "interval_start_utc"], as_of).select(
        "region", "interval_start_utc", "publish_time_utc", "actual_wind_mw", "actual_solar_mw")


def _mid_term(spark: SparkSession, folder: str, as_of) -> DataFrame:
    raw = _tables(spark, folder).renew_forecast()
    return latest_by_publication(raw, ["region", "interval_start_utc"], as_of).select(
        "region", "interval_start_utc", "interval_end_utc", "publish_time_utc",
        "wind_forecast_mw", "solar_forecast_mw")


def ingest_renewables_mid_term(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Newest vintage of each wind and solar forecast interval by ``as_of``."""
    return _mid_term(spark, folder, as_of)


def ingest_weather_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Which weather documents are usable, with day and hour counts; unusable
    ones are written aside with their ``doc_id``."""
    docs = _tables(spark, folder).weather_docs()
    invalid_payloads(docs).write.mode("overwrite").parquet(new_run_dir(spark, "weather-invalid"))
    return payload_summary(docs)


def ingest_equity_bars(spark: SparkSession, folder: str, start=EQUITY_START,
                       end=EQUITY_END) -> DataFrame:
    """Hourly bars of a New York wall-clock range, one per ticker and bar."""
    return equity_bars_in_range(_tables(spark, folder).equity_bars(), start, end)


# ---------------------------------------------------------------------------
# Filters, windows and parsing
# ---------------------------------------------------------------------------

def relative_day_window(spark: SparkSession, folder: str, as_of=AS_OF, back: int = 1,
                        ahead: int = 0, tz: str = MARKET_TZ) -> DataFrame:
    """Real-time rows of whole local days around ``as_of``."""
    from gridloom.functions.time import day_window
    start, end = day_window(as_of, tz, back, ahead)
    return prices.realtime_window(_tables(spark, folder).rt_prices(), start, end)


def select_location_prices(spark: SparkSession, folder: str,
                           location: str = "HB_GULF") -> DataFrame:
    """Real-time rows of one settlement point, compared exactly."""
    rows = prices.realtime_rows(_tables(spark, folder).rt_prices())
    return rows.where(F.col("location") == F.lit(location)).select(
        "interval_start", "location", "spp",
        F.lit("REAL_TIME_15_MIN").alias("market_name"))


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw real-time time text parsed on its own; null when invalid."""
    raw = _tables(spark, folder).rt_prices()
    parsed = parse_offset_timestamp("time")
    return raw.select(F.col("time").alias("raw"), "location", parsed.alias("parsed"),
                      parsed.isNotNull().alias("ok"))


def _distinct_starts(spark: SparkSession, folder: str) -> DataFrame:
    rows = prices.realtime_rows(_tables(spark, folder).rt_prices())
    return rows.select("interval_start").distinct()


def to_wall_clock_job(spark: SparkSession, folder: str, tz: str = MARKET_TZ) -> DataFrame:
    """Market wall-clock time of every real-time interval start."""
    return _distinct_starts(spark, folder).select(
        "interval_start", to_wall_clock("interval_start", tz).alias("wall"))


def floor_hour_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every real-time interval start floored to its hour."""
    return _distinct_starts(spark, folder).select(
        "interval_start", floor_hour("interval_start").alias("hour"))


def strip_zone_job(spark: SparkSession, folder: str, tz: str = "America/New_York") -> DataFrame:
    """Equity bar times as New York wall-clock times without a zone."""
    bars = _tables(spark, folder).equity_bars().select("ticker", "bar_time").distinct()
    return bars.select("ticker", "bar_time", strip_zone("bar_time", tz).alias("wall"))


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar columns of every load forecast hour on the feature clock."""
    hours = (_tables(spark, folder).load_forecast()
             .select(F.col("interval_start_utc").alias("date")).distinct())
    return with_calendar(hours, "date")


def standardize_time(spark: SparkSession, folder: str) -> DataFrame:
    """Real-time time texts and weather wall texts standardized to hourly
    instants: offsets kept, naive text read as UTC, then floored."""
    t = _tables(spark, folder)
    rt = t.rt_prices().select(F.lit("rt").alias("feed"), F.col("time").alias("source_time"))
    hours = flatten_hours(t.weather_docs(), keep=("doc_id",))
    weather = hours.select(F.lit("weather").alias("feed"),
                           F.concat("day_text", F.lit(" "), "hour_text").alias("source_time"))
    texts = rt.unionByName(weather)
    return texts.withColumn("date", floor_hour(parse_lenient_timestamp("source_time")))


# ---------------------------------------------------------------------------
# Weather hours
# ---------------------------------------------------------------------------

def _hours(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_hours(_tables(spark, folder).weather_docs())


def flatten_weather_hours(spark: SparkSession, folder: str) -> DataFrame:
    """One row per hour entry of every valid weather payload."""
    from gridloom.schemas import WEATHER_MEASURES
    return _hours(spark, folder).select(
        "doc_id", "station", "request_kind", "day_text", "hour_text", "epoch", "timezone",
        "date", *WEATHER_MEASURES)


def union_weather_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Yesterday and next-7-days hours stacked by column name; the epoch
    field, absent from yesterday requests, is padded with null."""
    hours = _hours(spark, folder)
    cols = ["doc_id", "request_kind", "day_text", "hour_text", "temp"]
    yesterday = hours.where(F.col("request_kind") == "yesterday").select(*cols)
    ahead = hours.where(F.col("request_kind") == "next7days").select(*cols, "epoch")
    return union_by_name([yesterday, ahead]).select(
        "doc_id", "request_kind", "day_text", "hour_text", "epoch", "temp")


def combine_date_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """Wall-clock time of each weather hour from its day and time texts."""
    return _hours(spark, folder).select(
        "doc_id", "day_text", "hour_text",
        combine_date_time("day_text", "hour_text").alias("wall"))


def localize_wall_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """Instant of each weather wall-clock hour in its payload's zone."""
    from gridloom.functions.time import localize_wall_time
    return _hours(spark, folder).select(
        "doc_id", "wall", "timezone",
        localize_wall_time("wall", F.col("timezone")).alias("instant"))


def split_at_as_of(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Weather hours labelled past or future against ``as_of``."""
    return (_hours(spark, folder).where(F.col("date").isNotNull())
            .select("doc_id", "station", "date",
                    F.when(F.col("date") <= F.lit(as_of), "past").otherwise("future")
                    .alias("half")))


# ---------------------------------------------------------------------------
# Prices
# ---------------------------------------------------------------------------

def _hourly_means(rows: DataFrame) -> DataFrame:
    return (series_hourly_mean(rows, ["spp"], ["location"], "interval_start", hour="hour",
                               count_as="n_rows")
            .withColumnRenamed("spp", "spp_mean"))


def _hourly_mean_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _hourly_means(prices.realtime_market_rows(
        prices.with_interval_start(_tables(spark, folder).rt_prices())))


def hourly_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted hourly mean real-time price per location over the whole feed."""
    return _hourly_mean_rows(spark, folder)


def hourly_mean_of_readable_days(spark: SparkSession, path: str) -> DataFrame:
    """:func:`hourly_mean` over real-time prices landed by market day at ``path``
    (see :func:`gridloom.sources.prices.ingest_realtime`), without the days of which
    a file can't be read. These go to the log and to a table of failed days."""
    from gridloom.schemas import RT_LANDED
    from gridloom.sources.daily_files import load_daily
    use_utc(spark)
    daily = load_daily(spark, path, RT_LANDED, "market_day", ["interval_start", "location", "spp"])
    report = new_run_dir(spark, "failed-days")
    daily.report().write.parquet(report)
    for day, reason in sorted(daily.failed.items()):
        log.warning("real-time prices of %s skipped: %s (see %s)", day, reason, report)
    return _hourly_means(daily.rows)


def priority_union(spark: SparkSession, folder: str, as_of=AS_OF, tz: str = MARKET_TZ
                   ) -> DataFrame:
    """Hourly prices per location from the best-ranked source present:
    real-time means, then day-ahead up to today, then the newest day-ahead."""
    t = _tables(spark, folder)
    realtime = (_hourly_mean_rows(spark, folder)
                .where(F.col("hour") <= F.lit(as_of))
                .select("location", F.col("hour").alias("date"), F.col("spp_mean").alias("lmp")))
    da = prices.day_ahead_rows(t.da_prices(), as_of)
    up_to_today = da.where(F.col("delivery_date") <= F.lit(local_day(as_of, tz))).select(
        "location", F.col("interval_start").alias("date"), F.col("spp").alias("lmp"))
    newest = prices.latest_delivery_day(da).select(
        "location", F.col("interval_start").alias("date"), F.col("spp").alias("lmp"))
    return series_priority_union([(1, realtime), (2, up_to_today), (3, newest)],
                                 ["location", "date"]).select("location", "date", "lmp", "rank")


def price_source_mix(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Hours of each location's price curve by source."""
    from gridloom.plans.reports import price_source_mix as mix
    return mix(price_curve(spark, folder, as_of))


def gap_filled_hourly_prices(spark: SparkSession, folder: str, start=SPINE_START,
                             end=SPINE_END) -> DataFrame:
    """Hourly real-time price per location on a complete spine, filled
    forward then backward.

    The hourly means are clustered by location and checkpointed once (both
    the spine and the values read them); the spine, the join and both fill
    windows then run on that partitioning without further shuffles.
    """
    shared_dir(spark)
    means = (_hourly_mean_rows(spark, folder)
             .select("location", F.col("hour").alias("date"), "spp_mean")
             .repartition("location")
             .checkpoint(eager=True))
    spine = hourly_spine(means.select("location").distinct(), start, end, "date")
    placed = spine.join(means, ["location", "date"], "left")
    filled = fill_forward_then_backward(placed.withColumn("price", F.col("spp_mean")),
                                        ["price"], ["location"], "date")
    return filled.select("location", "date", "price",
                         F.col("spp_mean").isNull().alias("filled"))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate daily median and 95th percentile of real-time prices per hub."""
    from gridloom.plans.reports import approx_price_quantiles as quantiles
    return quantiles(prices.realtime_rows(_tables(spark, folder).rt_prices()))


def approx_series_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct reporting locations per hub and day."""
    from gridloom.plans.reports import approx_series_counts as counts
    return counts(prices.realtime_rows(_tables(spark, folder).rt_prices()))


# ---------------------------------------------------------------------------
# Load and renewables
# ---------------------------------------------------------------------------

def _latest_load(spark: SparkSession, folder: str, as_of) -> DataFrame:
    raw = _tables(spark, folder).load_forecast().select(
        "area", "interval_start_utc", "publish_time_utc", "coast", "system_total", "north")
    return latest_by_publication(raw, ["area", "interval_start_utc"], as_of)


def latest_vintage_job(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Newest load forecast per area and interval among vintages published by ``as_of``."""
    return _latest_load(spark, folder, as_of)


def drop_incomplete_rows(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Newest load forecast rows that have every selected value."""
    cols = ["interval_start_utc", "area", "coast", "system_total", "north"]
    return drop_incomplete(_latest_load(spark, folder, as_of), cols).select(
        "area", "interval_start_utc", "coast", "system_total", "north")


def _per_hour(spark: SparkSession, folder: str, as_of, last: bool) -> DataFrame:
    rows = _mid_term(spark, folder, as_of).select(
        "region", floor_hour("interval_start_utc").alias("hour"), "interval_start_utc",
        "wind_forecast_mw", "solar_forecast_mw")
    pick = keep_last if last else keep_first
    return pick(rows, ["region", "hour"], ["interval_start_utc"])


def first_row_per_hour(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Earliest whole forecast row per region and hour."""
    return _per_hour(spark, folder, as_of, last=False)


def last_row_per_hour(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Last whole forecast row per region and hour."""
    return _per_hour(spark, folder, as_of, last=True)


def align_feeds_job(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Newest load, hourly real-time price and renewables actuals per site,
    inner-joined on the hour."""
    t = _tables(spark, folder)
    sites = t.sites()
    load = (sites.select("site_id", "area")
            .join(_latest_load(spark, folder, as_of)
                  .select("area", F.col("interval_start_utc").alias("date"), "coast"), "area")
            .select("site_id", "date", "coast"))
    price = (sites.select("site_id", F.col("price_location").alias("location"))
             .join(_hourly_mean_rows(spark, folder)
                   .select("location", F.col("hour").alias("date"), "spp_mean"), "location")
             .select("site_id", "date", "spp_mean"))
    renew = (sites.select("site_id", "region")
             .join(feed_plans.renewables_actuals(t.renew_actuals(), as_of), "region")
             .select("site_id", "date", "actual_wind_mw"))
    return align_feeds([load, price, renew], ["site_id", "date"])


# ---------------------------------------------------------------------------
# Equity spine and fills
# ---------------------------------------------------------------------------

def _equity_spine(spark: SparkSession, folder: str, start, end) -> DataFrame:
    return feed_plans.equity_on_spine(_tables(spark, folder).equity_bars(), start, end)


def hourly_spine_job(spark: SparkSession, folder: str, start=EQUITY_START,
                     end=EQUITY_END) -> DataFrame:
    """Every wall-clock hour of the range, both ends included, per ticker."""
    tickers = _tables(spark, folder).equity_bars().select("ticker").distinct()
    return hourly_spine(tickers, start, end, "date", wall_clock=True)


def reindex_to_spine_job(spark: SparkSession, folder: str, start=EQUITY_START,
                         end=EQUITY_END) -> DataFrame:
    """Each ticker's hourly closes on the complete spine, null where no bar."""
    return _equity_spine(spark, folder, start, end)


def forward_fill_job(spark: SparkSession, folder: str, start=EQUITY_START,
                     end=EQUITY_END) -> DataFrame:
    """Last observed close carried forward per ticker."""
    placed = _equity_spine(spark, folder, start, end)
    return forward_fill(placed, ["close"], ["ticker"], "date", suffix="_ffill").select(
        "ticker", "date", "close_ffill")


def backward_fill_job(spark: SparkSession, folder: str, start=EQUITY_START,
                      end=EQUITY_END) -> DataFrame:
    """Next observed close carried backward per ticker."""
    placed = _equity_spine(spark, folder, start, end)
    return backward_fill(placed, ["close"], ["ticker"], "date", suffix="_bfill").select(
        "ticker", "date", "close_bfill")


def format_timestamp_job(spark: SparkSession, folder: str, start=EQUITY_START,
                         end=EQUITY_END) -> DataFrame:
    """Spine hours rendered as text to the second."""
    return _equity_spine(spark, folder, start, end).select(
        "ticker", "date", format_timestamp("date").alias("text"))


# ---------------------------------------------------------------------------
# Profiles and reports
# ---------------------------------------------------------------------------

def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the raw real-time feed (NaN prices too)."""
    return profile_null_counts(_tables(spark, folder).rt_prices(), nan_columns=["spp"])


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct series per raw table."""
    t = _tables(spark, folder)
    return profile_row_counts({
        "rt_prices": (t.rt_prices(), "location"),
        "da_prices": (t.da_prices(), "location"),
        "load_forecast": (t.load_forecast(), "area"),
        "renew_actuals": (t.renew_actuals(), "region"),
        "renew_forecast": (t.renew_forecast(), "region"),
        "weather_docs": (t.weather_docs(), "station"),
        "equity_bars": (t.equity_bars(), "ticker"),
        "sites": (t.sites(), "site_id"),
    })


def feed_time_ranges(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Coverage of each feed half and of both feature tables."""
    from gridloom.plans.reports import feed_time_ranges as ranges
    t = _tables(spark, folder)
    feeds = build_feeds(t, as_of, whole=True).checkpoint()
    renew = union_by_name([
        feeds.renew_actual.select("region", "date", F.lit("actual").alias("kind")),
        feeds.renew_forecast.select("region", "date", F.lit("forecast").alias("kind"))])
    return ranges(feeds, renew)


def forecast_horizon_by_site(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """How far each site's forecast reaches per feed and after the join."""
    from gridloom.plans.reports import forecast_horizon_by_site as horizon
    return horizon(build_feeds(_tables(spark, folder), as_of, whole=True).checkpoint())


def feature_coverage_report(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Past hours per feed and after the join, per site."""
    from gridloom.plans.reports import feature_coverage_report as coverage
    return coverage(build_feeds(_tables(spark, folder), as_of, whole=True).checkpoint())


def first_n_per_series(spark: SparkSession, folder: str, as_of=AS_OF, n: int = 24
                       ) -> DataFrame:
    """The first ``n`` forecast hours of each site."""
    table = forecast_feature_table(spark, folder, as_of)
    return first_n(table, n, ["site_id"], "date").select("site_id", "date", "coast")


def last_n_per_series(spark: SparkSession, folder: str, as_of=AS_OF, n: int = 48
                      ) -> DataFrame:
    """The last ``n`` past hours of each site."""
    table = past_feature_table(spark, folder, as_of)
    return last_n(table, n, ["site_id"], "date").select("site_id", "date", "coast")


def sort_by_time_job(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Past feature rows in time order, missing times last, then by site."""
    table = past_feature_table(spark, folder, as_of)
    return sort_by_time(table.select("site_id", "date", "coast"), "date", ["site_id"])


# ---------------------------------------------------------------------------
# Model inputs and scoring
# ---------------------------------------------------------------------------

def conform_features(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Forecast features as the model's 22-element vector, with the target."""
    from gridloom.plans.model import conformed_features
    return conformed_features(forecast_feature_table(spark, folder, as_of))


def fit_min_max_job(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Per site and feature, the past minimum and maximum."""
    from gridloom.plans.model import scaling_stats
    return scaling_stats(past_feature_table(spark, folder, as_of))


def _model_inputs(spark: SparkSession, folder: str, as_of):
    from gridloom.plans.model import scaling_stats
    feeds = build_feeds(_tables(spark, folder), as_of).checkpoint()
    stats = scaling_stats(feature_table_past(feeds))
    return feature_table_forecast(feeds), stats


def apply_min_max_job(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Forecast features scaled with each site's past range."""
    from gridloom.plans.model import scaled_forecast
    forecast, stats = _model_inputs(spark, folder, as_of)
    return scaled_forecast(forecast, stats)


def sliding_sequences_job(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """24-row sliding sequences of each site's scaled forecast."""
    from gridloom.plans.model import forecast_sequences
    forecast, stats = _model_inputs(spark, folder, as_of)
    return forecast_sequences(forecast, stats)


def _scores(spark: SparkSession, folder: str, as_of):
    from gridloom.operators.sequences import score_sequences
    from gridloom.plans.model import forecast_sequences
    forecast, stats = _model_inputs(spark, folder, as_of)
    scored = score_sequences(forecast_sequences(forecast, stats), mean_of_first_feature)
    return scored.select("site_id", "end_date", "score"), stats


def score_sequences_job(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Every sequence scored by the fixed linear test model."""
    return _scores(spark, folder, as_of)[0]


def invert_min_max_job(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Scores mapped back to megawatts with each site's coast range."""
    from gridloom.operators.scaling import invert_min_max
    scores, stats = _scores(spark, folder, as_of)
    return invert_min_max(scores, "score", stats, "coast", ["site_id"],
                          "predicted_coast").select("site_id", "end_date", "predicted_coast")


def label_predictions(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Predictions dated at their sequence's last step, written as a table."""
    predicted = invert_min_max_job(spark, folder, as_of).select(
        "site_id", F.col("end_date").alias("date"), "predicted_coast")
    path = f"{new_run_dir(spark, 'predictions')}/coast"
    predicted.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def predict_load(spark: SparkSession, folder: str, as_of=AS_OF, make_predict_fn=None) -> DataFrame:
    """Predicted coast load per site and hour from 24-hour forecast
    sequences, scored by the caller's model (``make_predict_fn() -> predict(x)``)
    or else by a last-step linear model learned on the past table; the
    predictions are written as a table."""
    from gridloom.plans.model import predict_load as predict
    feeds = build_feeds(_tables(spark, folder), as_of).persist()
    try:
        path = f"{new_run_dir(spark, 'predict-load')}/coast"
        predict(feeds, make_predict_fn).write.mode("overwrite").parquet(path)
    finally:
        feeds.unpersist()
    return spark.read.parquet(path)


def learn_coast_load(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Coast load learned from past features and predicted for every forecast hour."""
    from gridloom.plans.model import learn_coast_load as learn
    return learn(build_feeds(_tables(spark, folder), as_of).checkpoint())


# ---------------------------------------------------------------------------
# Stores
# ---------------------------------------------------------------------------

PAST_STORE_COLUMNS = ["site_id", "date", "coast", "system_total", "lmp", "location",
                      "actual_wind_mw", "actual_solar_mw", "temp", "hour"]
FORECAST_STORE_COLUMNS = ["site_id", "date", "coast", "lmp", "wind_forecast_mw",
                          "solar_forecast_mw", "temp", "hour"]
AUDIT_COLUMNS = ["as_of", "store", "action", "batch_rows", "total_rows", "first_date",
                 "last_date"]


def _two_batches(spark: SparkSession, folder: str, past: bool):
    t = _tables(spark, folder)
    table = feature_table_past if past else feature_table_forecast
    return (table(build_feeds(t, PREVIOUS_AS_OF)), table(build_feeds(t, AS_OF)))


def append_new_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """The past store after merging the 2024-11-12 batch into the one
    created from the 2024-11-11 batch, stored rows winning."""
    from gridloom.plans.stores import merge_append, read_store
    old, new = _two_batches(spark, folder, past=True)
    run = new_run_dir(spark, "append-new-keys")
    merge_append(spark, f"{run}/past", old, f"{run}/_staging/old")
    merge_append(spark, f"{run}/past", new, f"{run}/_staging/new")
    return read_store(spark, f"{run}/past", old.schema).select(*PAST_STORE_COLUMNS)


def replace_from_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast store after replacing it from the 2024-11-12 batch on."""
    from gridloom.plans.stores import merge_replace, read_store
    old, new = _two_batches(spark, folder, past=False)
    run = new_run_dir(spark, "replace-from-batch")
    merge_replace(spark, f"{run}/forecast", old, f"{run}/_staging/old")
    merge_replace(spark, f"{run}/forecast", new, f"{run}/_staging/new")
    return read_store(spark, f"{run}/forecast", old.schema).select(*FORECAST_STORE_COLUMNS)


def rows_before_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored forecast rows strictly before the new batch's first hour per site."""
    from gridloom.plans.stores import rows_before_batch
    old, new = _two_batches(spark, folder, past=False)
    return rows_before_batch(old.select("site_id", "date"), new.select("site_id", "date"))


def store_csv_roundtrip(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """The past table written as CSV for exchange and read back typed."""
    from gridloom.operators.dedup import one_per_key
    from gridloom.sources.csv_store import read_csv_table, write_csv_table
    table = one_per_key(past_feature_table(spark, folder, as_of), ["site_id", "date"])
    path = f"{new_run_dir(spark, 'csv-roundtrip')}/past_csv"
    write_csv_table(table, path)
    back = read_csv_table(spark, path, table.schema)
    return back.select("site_id", "date", "coast", "system_total", "lmp", "location", "temp",
                       "hour_sin")


def write_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit row of merging the 2024-11-12 past batch into the store
    created from the 2024-11-11 batch."""
    from gridloom.plans.stores import append_audit, audit_row, merge_append, read_audit
    old, new = _two_batches(spark, folder, past=True)
    run = new_run_dir(spark, "write-audit")
    merge_append(spark, f"{run}/past", old, f"{run}/_staging/old")
    fields = merge_append(spark, f"{run}/past", new, f"{run}/_staging/new")
    append_audit(spark, f"{run}/audit", audit_row(spark, AS_OF, "past", fields))
    return read_audit(spark, f"{run}/audit")


def _store_schemas(spark: SparkSession, folder: str):
    t = _tables(spark, folder)
    feeds = build_feeds(t, AS_OF)
    return {"past": feature_table_past(feeds).schema,
            "forecast": feature_table_forecast(feeds).schema}


def refresh_stores(spark: SparkSession, folder: str,
                   runs=(PREVIOUS_AS_OF, AS_OF)) -> DataFrame:
    """Audit rows of incremental refreshes at each ``as_of`` of ``runs``,
    starting with no stores."""
    from gridloom.plans.stores import read_audit, refresh_stores as refresh, store_paths
    t = _tables(spark, folder)
    root = new_run_dir(spark, "refresh-stores")
    for as_of in runs:
        refresh(spark, t, root, as_of)
    return read_audit(spark, store_paths(root)["audit"]).select(*AUDIT_COLUMNS)


def restart_store_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stores after a refresh that stopped between its two writes and was
    rerun in full; equal to two uninterrupted runs."""
    from gridloom.plans.stores import refresh_stores as refresh, store_summary
    t = _tables(spark, folder)
    root = new_run_dir(spark, "restart-refresh")
    refresh(spark, t, root, PREVIOUS_AS_OF)
    refresh(spark, t, root, AS_OF, steps=("past",))
    refresh(spark, t, root, AS_OF)
    return store_summary(spark, root, _store_schemas(spark, folder))


def backfill_stores_daily(spark: SparkSession, folder: str,
                          first: dt.date = dt.date(2024, 10, 22),
                          last: dt.date = dt.date(2024, 11, 15)) -> DataFrame:
    """Stores after one refresh a day at 20:30Z from ``first`` to ``last``."""
    from gridloom.plans.history import daily_runs
    from gridloom.plans.stores import backfill_stores, store_summary
    root = new_run_dir(spark, "backfill")
    backfill_stores(spark, _tables(spark, folder), root, daily_runs(first, last))
    return store_summary(spark, root, _store_schemas(spark, folder))


def daily_forecast_run(spark: SparkSession, folder: str,
                       runs=(utc("2024-11-10T20:30:00Z"), PREVIOUS_AS_OF, AS_OF),
                       make_predict_fn=mean_of_first_feature) -> DataFrame:
    """The whole daily job, starting with no stores: refresh both at each ``as_of`` of
    ``runs``, score every forecast hour of the last one with the caller's model, and
    write the predicted coast load as a table."""
    from gridloom.plans.model import predict_from_stores
    from gridloom.plans.stores import read_store, refresh_stores as refresh, store_paths
    t = _tables(spark, folder)
    root = new_run_dir(spark, "daily-forecast")
    for as_of in runs:
        batches = refresh(spark, t, root, as_of)
    past = read_store(spark, store_paths(root)["past"], spark.read.parquet(batches["past"]).schema)
    predicted = predict_from_stores(past, spark.read.parquet(batches["forecast"]), make_predict_fn)
    predicted.write.parquet(f"{root}/predicted-coast")
    return spark.read.parquet(f"{root}/predicted-coast")


# ---------------------------------------------------------------------------
# Forecast quality and price events
# ---------------------------------------------------------------------------

def forecast_error_by_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Coast load forecast error per area and lead time in days, against the
    newest published value of each hour."""
    from gridloom.plans.analytics import forecast_error_by_lead as errors
    return errors(_tables(spark, folder).load_forecast())


def price_spike_hours(spark: SparkSession, folder: str, factor: float = 3.0) -> DataFrame:
    """Real-time hours priced above ``factor`` times the location's previous
    market-day median."""
    from gridloom.plans.analytics import price_spike_hours as spikes
    shared_dir(spark)
    hourly = _hourly_mean_rows(spark, folder).checkpoint(eager=True)
    return spikes(hourly, factor)


def price_volatility_by_hub(spark: SparkSession, folder: str) -> DataFrame:
    """Daily standard deviation and range of real-time prices per hub."""
    from gridloom.plans.analytics import price_volatility_by_hub as volatility
    return volatility(prices.realtime_rows(_tables(spark, folder).rt_prices()))


def congestion_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly real-time price of each node minus its trading hub's."""
    from gridloom.plans.analytics import congestion_spread as spread
    return spread(prices.realtime_rows(_tables(spark, folder).rt_prices()))


# ---------------------------------------------------------------------------
# Many runs at once
# ---------------------------------------------------------------------------

FIRST_RUN, LAST_RUN = dt.date(2024, 10, 22), dt.date(2024, 11, 15)


def forecast_feature_history(spark: SparkSession, folder: str, first: dt.date = FIRST_RUN,
                             last: dt.date = LAST_RUN) -> DataFrame:
    """Forecast features as known at 20:30Z of every day, with the load that followed."""
    from gridloom.plans.history import daily_runs, forecast_feature_history as history
    return history(_tables(spark, folder), daily_runs(first, last))


def backtest_load_model(spark: SparkSession, folder: str, first: dt.date = FIRST_RUN,
                        last: dt.date = LAST_RUN) -> DataFrame:
    """Load predictions of every past day, each from what was known by 20:30Z,
    beside the load that followed."""
    from gridloom.plans.backtest import backtest_load
    from gridloom.plans.history import daily_runs
    return backtest_load(_tables(spark, folder), daily_runs(first, last))


def restate_past_store(spark: SparkSession, folder: str, first: dt.date = FIRST_RUN,
                       last: dt.date = LAST_RUN) -> DataFrame:
    """Every value that changes when the past store of daily runs, which keeps each
    hour as first seen, takes the values last seen."""
    from gridloom.plans.history import daily_runs, feature_history
    from gridloom.plans.restate import restate_store
    from gridloom.plans.stores import KEYS, merge_append
    t = _tables(spark, folder)
    run = new_run_dir(spark, "restate-past-store")
    feature_history(t, daily_runs(first, last), past=True).write.parquet(f"{run}/history")
    history = spark.read.parquet(f"{run}/history")
    merge_append(spark, f"{run}/past", keep_first(history, KEYS, ["as_of"]).drop("as_of"), f"{run}/_staging")
    latest = keep_first(history, KEYS, [-F.unix_micros("as_of")]).drop("as_of")
    return restate_store(spark, f"{run}/past", latest, f"{run}/changes", "1")


# ---------------------------------------------------------------------------
# Gaps and settlement
# ---------------------------------------------------------------------------

def refetch_ranges(spark: SparkSession, folder: str, start=SPINE_START, end=SPINE_END) -> DataFrame:
    """Ranges of hours that each feed still lacks, per series, to request again."""
    from gridloom.operators.gaps import missing_ranges
    t = _tables(spark, folder)
    prices_there = _hourly_mean_rows(spark, folder).where("spp_mean is not null")
    load = latest_by_publication(t.load_forecast().select("area", "interval_start_utc", "publish_time_utc", "coast", "system_total"),
                                 ["area", "interval_start_utc"])
    renewables = latest_by_publication(t.renew_actuals().drop("interval_end_utc"), ["region", "interval_start_utc"])
    measures = ["actual_wind_mw", "actual_solar_mw"]
    renewables = series_hourly_mean(renewables, measures, ["region"], "interval_start_utc")
    weather = flatten_hours(t.weather_docs().where("request_kind = 'yesterday'"), keep=("station",))
    feeds = [("price", "location", t.rt_prices(), prices_there, "hour"),
             ("load", "area", t.load_forecast(), drop_incomplete(load, ["coast", "system_total"]), "interval_start_utc"),
             ("renewables", "region", t.renew_actuals(), drop_incomplete(renewables, measures), "date"),
             ("weather", "station", t.weather_docs(), weather, "date")]

    def named(name: str, key: str, rows: DataFrame, *columns) -> DataFrame:
        return rows.select(F.lit(name).alias("feed"), F.col(key).alias("series"), *columns)

    series = union_by_name([named(name, key, raw).distinct() for name, key, raw, _, _ in feeds])
    covered = union_by_name([named(name, key, rows, F.col(hour).alias("hour")) for name, key, _, rows, hour in feeds])
    return missing_ranges(covered, series, ["feed", "series"], "hour", start, end)


def site_energy_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Daily cost of each site's load, planned at day-ahead and the rest at
    real-time prices."""
    from gridloom.plans.settlement import planned_and_actual_load, site_energy_cost as cost
    t = _tables(spark, folder)
    day_ahead = prices.day_ahead_rows(t.da_prices()).select("location", F.col("interval_start").alias("date"), F.col("spp").alias("price"))
    realtime = _hourly_mean_rows(spark, folder).select("location", F.col("hour").alias("date"), F.col("spp_mean").alias("price"))
    return cost(t.sites(), planned_and_actual_load(t.load_forecast()), day_ahead, realtime)


# ---------------------------------------------------------------------------
# Planning and trading
# ---------------------------------------------------------------------------

def monthly_peak_alerts(spark: SparkSession, folder: str, first: dt.date = FIRST_RUN,
                        last: dt.date = LAST_RUN) -> DataFrame:
    """Whether and when each area expects a new monthly peak, as known at 20:30Z of every day."""
    from gridloom.plans.history import Runs, daily_runs
    from gridloom.plans.peaks import monthly_peak_alerts as alerts
    return alerts(_tables(spark, folder).load_forecast(), Runs(spark, daily_runs(first, last)))


def correct_renewables_forecast(spark: SparkSession, folder: str, first: dt.date = dt.date(2024, 10, 27),
                                last: dt.date = LAST_RUN) -> DataFrame:
    """Wind and solar forecasts at 20:30Z of every day, and without the errors that
    each region's last days show."""
    from gridloom.plans.forecast_errors import correct_renewables
    from gridloom.plans.history import daily_runs
    return correct_renewables(_tables(spark, folder), daily_runs(first, last))


def load_forecast_range(spark: SparkSession, folder: str, first: dt.date = dt.date(2024, 10, 29),
                        last: dt.date = dt.date(2024, 11, 12)) -> DataFrame:
    """The range that should hold each coming hour's coast load in 80 % of cases, as
    known at 20:30Z of every day, beside the load that followed."""
    from gridloom.plans.forecast_errors import load_range
    from gridloom.plans.history import daily_runs
    return load_range(_tables(spark, folder).load_forecast(), daily_runs(first, last))


def storage_value(spark: SparkSession, folder: str) -> DataFrame:
    """What a battery could at best have earned at each location on each market day."""
    from gridloom.plans.trading import storage_value as value
    return value(_hourly_mean_rows(spark, folder))


def best_hedge_hub(spark: SparkSession, folder: str) -> DataFrame:
    """The trading hub that follows each other location's price most closely."""
    from gridloom.plans.trading import best_hedge_hub as hedge
    shared_dir(spark)
    # Rows without a time are dropped after the aggregate, so that each time is parsed once.
    rows = prices.realtime_market_rows(prices.with_interval_start(_tables(spark, folder).rt_prices()))
    hourly = rows.groupBy("location", floor_hour("interval_start").alias("hour")).agg(
        F.avg("spp").alias("spp_mean"), F.max(F.col("location_type") == "trading hub").alias("is_hub")).where("hour is not null").checkpoint()
    return hedge(hourly, hourly.where("is_hub"))


def extend_price_horizon(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Forecast features as far as load, renewables and weather reach, with usual
    prices after the last day-ahead one."""
    from gridloom.plans.price_horizon import with_price_horizon
    shared_dir(spark)
    t = _tables(spark, folder)
    return with_price_horizon(build_feeds(t, as_of), t.rt_prices())


def best_known_features(spark: SparkSession, folder: str, start=SPINE_START, end=SPINE_END) -> DataFrame:
    """Past features of every site and hour, each value from the best source that has it."""
    from gridloom.plans.best_known import best_known_features as features
    return features(_tables(spark, folder), start, end)
