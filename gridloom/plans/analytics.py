"""Forecast-quality and price-event analytics over the landed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.functions.time import MARKET_TZ, local_date
from gridloom.operators.dedup import keep_last, one_per_key
from gridloom.sources.feeds import nan_as_null


def forecast_error_by_lead(load_raw: DataFrame, value: str = "coast") -> DataFrame:
    """Accuracy of load forecast vintages by how far ahead they were published.

    Each vintage's ``value`` for an interval is compared with the newest
    published value for the same area and interval (the final word). Lead is
    whole days from publication to the interval start (negative when the
    vintage was published after the interval began). The final vintage itself
    is left out; copies count once. Output per ``(area, lead_days)``:
    ``vintages``, mean absolute error and mean absolute percentage error.

    Vintages are joined to their finals on ``(area, interval_start_utc)``, a
    shuffle join on the full key that stays balanced however many vintages a
    hot area has.
    """
    keys = ["area", "interval_start_utc"]
    rows = one_per_key(nan_as_null(load_raw.select(*keys, "publish_time_utc", value)),
                       [*keys, "publish_time_utc"])
    final = keep_last(rows, keys, ["publish_time_utc"]).select(
        *keys, F.col("publish_time_utc").alias("_final_published"),
        F.col(value).alias("_final"))
    lead_seconds = (F.unix_seconds("interval_start_utc") - F.unix_seconds("publish_time_utc"))
    compared = (rows.join(final, keys)
                .where(F.col("publish_time_utc") < F.col("_final_published"))
                .where(F.col(value).isNotNull() & F.col("_final").isNotNull())
                .withColumn("lead_days", F.floor(lead_seconds / F.lit(86400)).cast("int"))
                .withColumn("_abs", F.abs(F.col(value) - F.col("_final"))))
    return compared.groupBy("area", "lead_days").agg(
        F.count(F.lit(1)).alias("vintages"),
        F.avg("_abs").alias("mae"),
        F.avg(F.when(F.col("_final") != 0, F.col("_abs") / F.abs(F.col("_final"))))
        .alias("mape"))


def price_spike_hours(hourly: DataFrame, factor: float = 3.0, tz: str = MARKET_TZ
                      ) -> DataFrame:
    """Hours whose real-time mean exceeds ``factor`` times the location's
    median hourly mean of the previous market day.

    ``hourly`` is ``location, hour, spp_mean``, read twice (hours and daily
    medians), so callers should pass a materialized table. The daily medians
    are one small exact aggregate per location and day (at most 25 hourly
    values each), joined back on ``(location, day)``. Output: ``location, hour,
    spp_mean, prior_day_median, ratio``; a non-positive or missing median
    flags nothing.
    """
    with_day = hourly.where(F.col("spp_mean").isNotNull()).withColumn(
        "day", local_date("hour", tz))
    medians = (with_day.groupBy("location", "day")
               .agg(F.median("spp_mean").alias("prior_day_median"))
               .withColumn("day", F.date_add("day", 1)))
    joined = with_day.join(medians, ["location", "day"])
    return (joined.where((F.col("prior_day_median") > 0)
                         & (F.col("spp_mean") > F.lit(factor) * F.col("prior_day_median")))
                  .select("location", "hour", "spp_mean", "prior_day_median",
                          (F.col("spp_mean") / F.col("prior_day_median")).alias("ratio")))


def price_volatility_by_hub(rows: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Daily spread of real-time prices per trading hub and market day: sample
    standard deviation, minimum, maximum and count of the non-null prices of
    the hub's settlement points (repeats count). One grouped aggregate with
    partial aggregation, so a hub holding a large share of rows costs one
    partial row per task."""
    priced = rows.where(F.col("spp").isNotNull() & F.col("hub").isNotNull())
    return (priced.groupBy("hub", local_date("interval_start", tz).alias("day"))
                  .agg(F.stddev_samp("spp").alias("spp_stddev"), F.min("spp").alias("spp_min"),
                       F.max("spp").alias("spp_max"), F.count(F.lit(1)).alias("n_prices")))


def congestion_spread(rows: DataFrame) -> DataFrame:
    """Hourly real-time price of each settlement point minus that of its
    trading hub, where congestion separates a node from its hub.

    ``rows`` are parsed real-time rows (``interval_start, location, hub,
    spp``), read once. Hourly means are taken per ``(location, hub)``; a window
    over ``(hub, hour)`` hands each the mean of the hub's own series (the rows
    whose location is the hub). A window holds one row per node, however many
    prices a hot hub has. Hours without a hub series and rows without a hub are
    left out. Output: ``location, hub, hour, node_mean, hub_mean, spread``.
    """
    hourly = (rows.where(F.col("hub").isNotNull() & F.col("interval_start").isNotNull())
              .groupBy("location", "hub", F.date_trunc("HOUR", "interval_start").alias("hour"))
              .agg(F.avg("spp").alias("node_mean")))
    of_hub = F.max(F.when(F.col("location") == F.col("hub"), F.struct("node_mean")))
    return (hourly.withColumn("_hub", of_hub.over(Window.partitionBy("hub", "hour")))
            .where((F.col("location") != F.col("hub")) & F.col("_hub").isNotNull())
            .select("location", "hub", "hour", "node_mean", F.col("_hub.node_mean").alias("hub_mean"),
                    (F.col("node_mean") - F.col("_hub.node_mean")).alias("spread")))
