"""Past and forecast feature tables: four feeds per site joined on the hour.

Each feed is built once per ``as_of`` and split into halves by a filter, so
both tables (and the reports over them) share one plan per feed. Sites map
each feed's natural key to a ``site_id`` through a small join; the site table
grows with the number of sites only, so Spark broadcasts it while its size
estimate is under the broadcast threshold and shuffles otherwise. The four
site-keyed feeds are then inner-joined on ``(site_id, date)``; all joins share
that key, so each feed is exchanged once and the joins chain without further
shuffles.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.calendar import CALENDAR_COLUMNS, with_calendar
from gridloom.functions.time import FEATURE_CLOCK, MARKET_TZ, day_window, local_day
from gridloom.operators.series import align_feeds
from gridloom.plans.feeds import (load_feed, price_curve, renewables_actuals,
                                  renewables_forecast, weather_feed)
from gridloom.schemas import WEATHER_MEASURES
from gridloom.session import shared_dir
from gridloom.sources.prices import text_day_prefilter
from gridloom.sources.tables import Tables
from gridloom.sources.weather import RESPONSE_DAYS

PAST_COLUMNS = (["site_id", "date", "coast", "system_total", "lmp", "location",
                 "actual_wind_mw", "actual_solar_mw"] + WEATHER_MEASURES + CALENDAR_COLUMNS)
FORECAST_COLUMNS = (["site_id", "date", "coast", "system_total", "lmp", "location",
                     "wind_forecast_mw", "solar_forecast_mw"] + WEATHER_MEASURES
                    + CALENDAR_COLUMNS)


@dataclass
class Feeds:
    """The hourly feeds of one run, each with both halves where it has them."""

    as_of: dt.datetime
    sites: DataFrame
    load: DataFrame
    price: DataFrame
    renew_actual: DataFrame
    renew_forecast: DataFrame
    weather: DataFrame

    def persist(self) -> Feeds:
        """Keep the feeds while several tables are built from them. Persisted
        blocks are recomputed from lineage if an executor is lost."""
        for df in (self.load, self.price, self.renew_actual, self.renew_forecast,
                   self.weather):
            df.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def checkpoint(self) -> Feeds:
        """Materialize every feed once in the shared checkpoint folder and
        read it back from there, for jobs with several consumers of the same
        feeds. Lineage is cut, so a lost executor re-reads the files instead
        of recomputing the feeds."""
        shared_dir(self.sites.sparkSession)
        return Feeds(self.as_of, self.sites, *[
            df.checkpoint(eager=True) for df in (self.load, self.price, self.renew_actual,
                                                 self.renew_forecast, self.weather)])

    def unpersist(self) -> None:
        for df in (self.load, self.price, self.renew_actual, self.renew_forecast,
                   self.weather):
            df.unpersist()


def build_feeds(tables: Tables, as_of: dt.datetime, whole: bool = False) -> Feeds:
    """All feeds at one ``as_of`` from the landed tables.

    The feature tables begin with the load feed's first day, so by default no
    earlier day-ahead price or weather response is read, however long ago some
    location or station has stopped, nor any series that no site uses. With
    ``whole``, all series are there, with their last rows."""
    day = None if whole else local_day(as_of, MARKET_TZ) - dt.timedelta(days=1)
    requested = None if whole else as_of - dt.timedelta(days=RESPONSE_DAYS + 2)
    realtime, series = tables.rt_prices(), ("location", "price_location", "time")
    if not whole:
        realtime = text_day_prefilter(realtime, "time", *day_window(as_of, MARKET_TZ, back=1, ahead=0))

    def used(rows: DataFrame, *series: str) -> DataFrame:
        return rows if whole else tables.of_sites(rows, *series)

    return Feeds(
        as_of=as_of,
        sites=tables.sites(),
        load=load_feed(used(tables.load_forecast(), "area"), as_of),
        price=price_curve(used(realtime, *series), used(tables.da_prices(), *series), as_of, since=day),
        renew_actual=renewables_actuals(used(tables.renew_actuals(), "region"), as_of),
        renew_forecast=renewables_forecast(used(tables.renew_forecast(), "region"), as_of),
        weather=weather_feed(used(tables.weather_docs(), "station", "station", "payload"), as_of, requested),
    )


def site_feeds(feeds: Feeds, past: bool) -> list[DataFrame]:
    """Load, prices, renewables and weather of one half, each by ``site_id, date``."""
    sites = feeds.sites.select("site_id", "area", "price_location", "region", "station")
    half = F.col("is_past") if past else ~F.col("is_past")
    load = (sites.select("site_id", "area")
            .join(feeds.load.where(half), "area")
            .select("site_id", "date", "coast", "system_total"))
    price = (sites.select("site_id", F.col("price_location").alias("location"))
             .join(feeds.price.where(half), "location")
             .select("site_id", "date", "lmp", "location"))
    renew_df = feeds.renew_actual if past else feeds.renew_forecast
    renew_cols = (["actual_wind_mw", "actual_solar_mw"] if past
                  else ["wind_forecast_mw", "solar_forecast_mw"])
    renew = (sites.select("site_id", "region")
             .join(renew_df, "region")
             .select("site_id", "date", *renew_cols))
    weather = (sites.select("site_id", "station")
               .join(feeds.weather.where(half), "station")
               .select("site_id", "date", *WEATHER_MEASURES))
    return [load, price, renew, weather]


def feature_table(feeds: Feeds, past: bool, tz: str = FEATURE_CLOCK) -> DataFrame:
    """Join each site's four feeds on the hour and add calendar columns.

    An hour missing from any feed is lost and repeated keys multiply; sites
    without a region give no rows. Past uses renewables actuals, forecast uses
    the renewables forecast.
    """
    joined = align_feeds(site_feeds(feeds, past), ["site_id", "date"])
    return with_calendar(joined, "date", tz).select(
        *(PAST_COLUMNS if past else FORECAST_COLUMNS))


def feature_table_past(feeds: Feeds, tz: str = FEATURE_CLOCK) -> DataFrame:
    """Past load, price, renewables actuals and weather per site and hour."""
    return feature_table(feeds, True, tz)


def feature_table_forecast(feeds: Feeds, tz: str = FEATURE_CLOCK) -> DataFrame:
    """Future load, price, renewables forecast and weather per site and hour;
    the shortest feed sets the horizon."""
    return feature_table(feeds, False, tz)
