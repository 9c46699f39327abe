"""Coverage and distribution reports over the feeds and feature tables.

All are aggregates over plans the feature tables already use, so Spark reuses
their exchanges; per-site reports join a per-key aggregate to the site table.
Approximate reports use Spark's mergeable sketches (quantile summaries and
HyperLogLog++), which aggregate partially in each task, so a hot hub costs no
more than a small sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.time import MARKET_TZ, local_date
from gridloom.operators.profile import time_range
from gridloom.plans.features import Feeds, feature_table_forecast, feature_table_past


def _halves(df: DataFrame, flag, names: tuple[str, str]) -> DataFrame:
    """Time range of both halves of one feed in a single aggregate."""
    name = F.when(flag, F.lit(names[0])).otherwise(F.lit(names[1]))
    return df.groupBy(name.alias("name")).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"))


def feed_time_ranges(feeds: Feeds, renewables: DataFrame) -> DataFrame:
    """Earliest and latest date and row count of each feed half and both
    feature tables; an empty half gives null dates and zero rows."""
    past = F.col("is_past")
    parts = [
        _halves(feeds.load, past, ("load_past", "load_future")),
        _halves(feeds.price, past, ("price_past", "price_future")),
        _halves(renewables, F.col("kind") == "actual", ("renew_actual", "renew_forecast")),
        _halves(feeds.weather, past, ("weather_past", "weather_future")),
        time_range({"feature_past": (feature_table_past(feeds), "date"),
                    "feature_forecast": (feature_table_forecast(feeds), "date")}),
    ]
    found = parts[0]
    for p in parts[1:]:
        found = found.unionByName(p)
    spark = feeds.sites.sparkSession
    names = spark.createDataFrame([(n,) for n in REPORT_NAMES], "name string")
    return names.join(found, "name", "left").select(
        "name", "first_date", "last_date",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


REPORT_NAMES = ["load_past", "load_future", "price_past", "price_future", "renew_actual",
                "renew_forecast", "weather_past", "weather_future", "feature_past",
                "feature_forecast"]


def _per_site(sites: DataFrame, feed: DataFrame, site_col: str, feed_col: str,
              agg, name: str) -> DataFrame:
    per_key = feed.groupBy(feed_col).agg(agg.alias(name))
    return (sites.select("site_id", F.col(site_col).alias(feed_col))
                 .join(per_key, feed_col, "left").select("site_id", name))


def forecast_horizon_by_site(feeds: Feeds) -> DataFrame:
    """Per site, the last future hour of each feed and of their join."""
    future = ~F.col("is_past")
    sites = feeds.sites
    parts = [
        _per_site(sites, feeds.load.where(future), "area", "area",
                  F.max("date"), "load_last"),
        _per_site(sites, feeds.price.where(future), "price_location", "location",
                  F.max("date"), "price_last"),
        _per_site(sites, feeds.renew_forecast, "region", "region",
                  F.max("date"), "renew_last"),
        _per_site(sites, feeds.weather.where(future), "station", "station",
                  F.max("date"), "weather_last"),
    ]
    joint = feature_table_forecast(feeds).groupBy("site_id").agg(
        F.max("date").alias("joint_last"))
    out = sites.select("site_id")
    for p in parts:
        out = out.join(p, "site_id", "left")
    return out.join(joint, "site_id", "left")


def feature_coverage_report(feeds: Feeds) -> DataFrame:
    """Per site, distinct past hours offered by each feed and kept by the join."""
    past = F.col("is_past")
    sites = feeds.sites
    hours = F.count_distinct("date")
    parts = [
        _per_site(sites, feeds.load.where(past), "area", "area", hours, "load_hours"),
        _per_site(sites, feeds.price.where(past), "price_location", "location", hours,
                  "price_hours"),
        _per_site(sites, feeds.renew_actual, "region", "region", hours, "renew_hours"),
        _per_site(sites, feeds.weather.where(past), "station", "station", hours,
                  "weather_hours"),
    ]
    joined = feature_table_past(feeds).groupBy("site_id").agg(hours.alias("joined_hours"))
    out = sites.select("site_id")
    for p in parts + [joined]:
        out = out.join(p, "site_id", "left")
    counts = ["load_hours", "price_hours", "renew_hours", "weather_hours", "joined_hours"]
    return out.select("site_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                   for c in counts])


def price_source_mix(curve: DataFrame) -> DataFrame:
    """Per location and source: hours, hours with a null price, past hours."""
    return curve.groupBy("location", "source").agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_if(F.col("lmp").isNull()).cast("bigint").alias("null_hours"),
        F.count_if(F.col("is_past")).cast("bigint").alias("past_hours"))


def approx_price_quantiles(rows: DataFrame, tz: str = MARKET_TZ,
                           accuracy: int = 1000) -> DataFrame:
    """Approximate median and 95th percentile of real-time prices per hub and
    market day; rank error at most ``1 / accuracy`` of the group size. The
    count is exact; repeats count."""
    priced = rows.where(F.col("spp").isNotNull() & F.col("hub").isNotNull())
    q = F.percentile_approx("spp", [0.5, 0.95], accuracy)
    return (priced.groupBy("hub", local_date("interval_start", tz).alias("day"))
                  .agg(q.alias("q"), F.count(F.lit(1)).alias("n_prices"))
                  .select("hub", "day", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                          "n_prices"))


def approx_series_counts(rows: DataFrame, tz: str = MARKET_TZ, rsd: float = 0.01
                         ) -> DataFrame:
    """Approximate distinct reporting locations per hub and market day (a null
    hub is its own group), with relative standard deviation ``rsd``."""
    return (rows.groupBy("hub", local_date("interval_start", tz).alias("day"))
                .agg(F.approx_count_distinct("location", rsd).alias("locations")))
