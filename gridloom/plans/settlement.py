"""What the load behind a site costs when its forecast is bought a day ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.time import MARKET_TZ, local_date, nan_to_null, to_wall_clock


def planned_and_actual_load(raw: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Per area and hour, ``planned``: coast load of the newest vintage published
    before the hour's market day began, and ``actual``: that of the newest vintage
    ever. A null in either is kept, not replaced by an older value. Columns:
    ``area, date, market_day, planned, actual``."""
    midnight = F.date_trunc("DAY", to_wall_clock("interval_start_utc", tz)).cast("timestamp_ntz")
    day_start = F.convert_timezone(F.lit(tz), F.lit("UTC"), midnight).cast("timestamp")
    vintage = F.struct("publish_time_utc", nan_to_null("coast").alias("coast"))
    newest = raw.groupBy("area", "interval_start_utc").agg(
        F.max(vintage).alias("last"), F.max(F.when(F.col("publish_time_utc") < day_start, vintage)).alias("plan"))
    return newest.select("area", F.col("interval_start_utc").alias("date"), local_date("interval_start_utc", tz).alias("market_day"),
                         F.col("plan.coast").alias("planned"), F.col("last.coast").alias("actual"))


def site_energy_cost(sites: DataFrame, load: DataFrame, day_ahead: DataFrame, realtime: DataFrame) -> DataFrame:
    """Daily energy cost per site: the planned load at day-ahead prices, and what the
    actual load differs from it at real-time prices.

    ``load`` comes from :func:`planned_and_actual_load`; ``day_ahead`` and
    ``realtime`` hold one ``price`` per ``location`` and ``date``. Hours without any
    of the four values are left out. Columns: ``site_id, market_day, hours,
    planned_mwh, actual_mwh, cost, spot_cost``, the last being the actual load at
    real-time prices alone.
    """
    used = sites.select(F.col("price_location").alias("location")).distinct()
    prices = (day_ahead.where("price is not null").select("location", "date", F.col("price").alias("da"))
              .join(used, "location", "left_semi")
              .join(realtime.where("price is not null").select("location", "date", F.col("price").alias("rt")), ["location", "date"]))
    hours = (sites.select("site_id", "area", F.col("price_location").alias("location"))
             .join(load.where("planned is not null and actual is not null"), "area")
             .join(prices, ["location", "date"]))
    return hours.groupBy("site_id", "market_day").agg(
        F.count(F.lit(1)).alias("hours"), F.sum("planned").alias("planned_mwh"), F.sum("actual").alias("actual_mwh"),
        F.sum(F.col("planned") * F.col("da") + (F.col("actual") - F.col("planned")) * F.col("rt")).alias("cost"),
        F.sum(F.col("actual") * F.col("rt")).alias("spot_cost"))
