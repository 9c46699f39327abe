"""Past features without holes, each value from the best source that has it.

The past feature table drops an hour that any feed lacks. To refit a model one would
rather keep every hour and fill a missing measurement with what was forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.calendar import with_calendar
from gridloom.functions.time import FEATURE_CLOCK, nan_to_null
from gridloom.operators.fill import hourly_spine
from gridloom.operators.series import hourly_mean
from gridloom.plans.features import PAST_COLUMNS
from gridloom.schemas import WEATHER_MEASURES
from gridloom.sources.prices import realtime_window, text_day_prefilter, with_interval_start
from gridloom.sources.tables import Tables
from gridloom.sources.weather import flatten_hours

PUBLISHED, INTERVAL = "publish_time_utc", "interval_start_utc"


def last_value(value: str, *order: str) -> Column:
    """Aggregate: the non-null ``value`` with the greatest ``order``, ties to the
    greater value; NaN is null."""
    clean = nan_to_null(value)
    return F.max(F.when(clean.isNotNull(), F.struct(*order, clean.alias("value"))))


def last_values(rows: DataFrame, keys: list[str], values: list[str], *order: str) -> DataFrame:
    """Per key, each of ``values`` on its own as :func:`last_value` has it."""
    return rows.groupBy(*keys).agg(*[last_value(v, *order).alias(v) for v in values]).select(
        *keys, *[F.col(v)["value"].alias(v) for v in values])


def best_known_features(tables: Tables, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """One row for every site with a region and every hour from ``start`` to ``end``,
    both included, with the columns of the past feature table.

    Load comes from its last vintage; prices from the real-time mean, else day-ahead;
    wind and solar from the mean of actuals, else the forecast; weather from responses
    about the day before, else from forecasts. ``fallbacks`` counts the values that are
    null or come from the second source. Each feed is reduced to one row per series and
    hour before sites are joined to it.
    """
    stop = end + dt.timedelta(hours=1)

    def inside(rows: DataFrame, t: str) -> DataFrame:
        return rows.where((F.col(t) >= F.lit(start)) & (F.col(t) < F.lit(stop)))

    load = last_values(inside(tables.of_sites(tables.load_forecast(), "area"), INTERVAL), ["area", INTERVAL], ["coast", "system_total"], PUBLISHED)
    series = ("location", "price_location", "time")
    realtime = tables.of_sites(text_day_prefilter(tables.rt_prices(), "time", start, stop), *series)
    realtime = hourly_mean(realtime_window(realtime, start, stop), ["spp"], ["location"], "interval_start")
    near = tables.of_sites(tables.da_prices(), *series).where(F.col("delivery_date").between(F.lit(start.date() - dt.timedelta(days=2)),
                                                                   F.lit(stop.date() + dt.timedelta(days=2))))
    day_ahead = last_values(inside(with_interval_start(near), "interval_start"), ["location", "interval_start"], ["spp"], PUBLISHED)
    measured = ["actual_wind_mw", "actual_solar_mw"]
    actuals = hourly_mean(last_values(inside(tables.of_sites(tables.renew_actuals(), "region"), INTERVAL), ["region", INTERVAL], measured, PUBLISHED),
                          measured, ["region"], INTERVAL)
    forecast = last_values(inside(tables.of_sites(tables.renew_forecast(), "region"), INTERVAL), ["region", INTERVAL],
                           ["wind_forecast_mw", "solar_forecast_mw"], PUBLISHED)
    order = ["measured", "requested_utc", "doc_id"]
    hours = inside(flatten_hours(tables.of_sites(tables.weather_docs(), "station", "station", "payload"), keep=("doc_id", "station", "request_kind", "requested_utc")), "date")
    weather = (hours.withColumn("measured", F.col("request_kind") == "yesterday").groupBy("station", "date")
               .agg(*[last_value(m, *order).alias(m) for m in WEATHER_MEASURES]))

    sites = tables.sites().where("region is not null").select("site_id", "area", F.col("price_location").alias("location"), "region", "station")
    rows = hourly_spine(sites.select("site_id", "location"), start, end, "date")
    for feed, key, t in [(load, "area", INTERVAL), (realtime.withColumnRenamed("spp", "realtime"), "location", "date"),
                         (day_ahead.withColumnRenamed("spp", "day_ahead"), "location", "interval_start"),
                         (actuals, "region", "date"), (forecast, "region", INTERVAL), (weather, "station", "date")]:
        of_sites = sites.select("site_id", key).join(feed.withColumnRenamed(t, "date"), key).drop(key)
        rows = rows.join(of_sites, ["site_id", "date"], "left")

    first = ["coast", "system_total", "realtime", *measured, *[f"{m}.measured" for m in WEATHER_MEASURES]]
    # Weather says itself whether it was measured; the others are null in their first source.
    second = [~F.coalesce(F.col(c), F.lit(False)) if c.endswith(".measured") else F.col(c).isNull() for c in first]
    filled = rows.withColumn("fallbacks", sum((s.cast("int") for s in second), F.lit(0))).withColumns({
        "lmp": F.coalesce("realtime", "day_ahead"), "actual_wind_mw": F.coalesce("actual_wind_mw", "wind_forecast_mw"),
        "actual_solar_mw": F.coalesce("actual_solar_mw", "solar_forecast_mw"),
        **{m: F.col(m)["value"] for m in WEATHER_MEASURES}})
    return with_calendar(filled, "date", FEATURE_CLOCK).select(*PAST_COLUMNS, "fallbacks")
