"""Forecast features beyond the last day-ahead price.

Day-ahead prices end tomorrow, while load, renewables and weather are forecast for
days. Later hours get the price that is usual at their location and hour of day, so
that the missing price doesn't cut the feature table short.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.calendar import with_calendar
from gridloom.functions.time import FEATURE_CLOCK, MARKET_TZ, to_wall_clock
from gridloom.operators.series import align_feeds, hourly_mean
from gridloom.plans.features import FORECAST_COLUMNS, Feeds, site_feeds
from gridloom.sources.prices import realtime_window

KEYS = ["site_id", "date"]


def usual_prices(rt_raw: DataFrame, locations: DataFrame, as_of: dt.datetime, days: int = 28,
                 tz: str = MARKET_TZ) -> DataFrame:
    """``location, local_hour, usual``: the median hourly real-time price of each hour
    of the market clock over the last ``days`` before ``as_of``; older rows are not
    read, and only ``locations`` are kept."""
    rows = realtime_window(rt_raw, as_of - dt.timedelta(days=days), as_of).join(locations, "location", "left_semi")
    hourly = hourly_mean(rows, ["spp"], ["location"], "interval_start").where("spp is not null")
    return hourly.groupBy("location", F.hour(to_wall_clock("date", tz)).alias("local_hour")).agg(F.median("spp").alias("usual"))


def with_price_horizon(feeds: Feeds, rt_raw: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """The forecast feature table with every hour that load, renewables and weather
    reach. ``price_known`` tells whether the price curve has the hour; ``lmp`` is then
    its value, even if null. Elsewhere it is the usual price of the location's hour, or
    that of all used locations if it has none (0 without any price at all)."""
    load, price, renewables, weather = site_feeds(feeds, past=False)
    sites = feeds.sites.select("site_id", F.col("price_location").alias("location"))
    usual = usual_prices(rt_raw, sites.select("location"), feeds.as_of, tz=tz).checkpoint()
    # At most 24 rows.
    overall = F.broadcast(usual.groupBy("local_hour").agg(F.median("usual").alias("overall")))
    hours = (align_feeds([load, renewables, weather], KEYS)
             .join(price.select(*KEYS, "lmp", F.lit(True).alias("price_known")), KEYS, "left")
             .join(sites, "site_id")
             .withColumn("local_hour", F.hour(to_wall_clock("date", tz)))
             .join(usual, ["location", "local_hour"], "left").join(overall, "local_hour", "left"))
    known = F.coalesce("price_known", F.lit(False))
    priced = hours.withColumns({"price_known": known, "lmp": F.when(known, F.col("lmp")).otherwise(
        F.coalesce("usual", "overall", F.lit(0.0)))})
    return with_calendar(priced, "date", FEATURE_CLOCK).select(*FORECAST_COLUMNS, "price_known")
