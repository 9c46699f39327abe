"""Declared schemas of the landed feeds and of the weather payload.

Nothing is inferred: every scan passes one of these, so a drifting upstream
file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

RT_PRICES = T.StructType([
    T.StructField("time", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("location_type", T.StringType()),
    T.StructField("hub", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("spp", T.DoubleType()),
])

# Real-time rows as ingested: ``raw`` and ``reason`` are set on quarantined rows.
RT_LANDED = T.StructType([
    T.StructField("raw", RT_PRICES),
    T.StructField("reason", T.StringType()),
    T.StructField("interval_start", T.TimestampType()),
    T.StructField("location", T.StringType()),
    T.StructField("location_type", T.StringType()),
    T.StructField("hub", T.StringType()),
    T.StructField("spp", T.DoubleType()),
    T.StructField("market_day", T.DateType()),
])

DA_PRICES = T.StructType([
    T.StructField("time", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("location_type", T.StringType()),
    T.StructField("hub", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("delivery_date", T.DateType()),
    T.StructField("publish_time_utc", T.TimestampType()),
    T.StructField("spp", T.DoubleType()),
])

# Weather zones of the load forecast, in the order they are published.
LOAD_ZONES = ["coast", "east", "far_west", "north", "north_central",
              "south_central", "southern", "west"]

LOAD_FORECAST = T.StructType(
    [
        T.StructField("interval_start_utc", T.TimestampType()),
        T.StructField("interval_end_utc", T.TimestampType()),
        T.StructField("publish_time_utc", T.TimestampType()),
        T.StructField("area", T.StringType()),
    ]
    + [T.StructField(z, T.DoubleType()) for z in LOAD_ZONES]
    + [T.StructField("system_total", T.DoubleType())]
)

RENEW_ACTUALS = T.StructType([
    T.StructField("interval_start_utc", T.TimestampType()),
    T.StructField("interval_end_utc", T.TimestampType()),
    T.StructField("publish_time_utc", T.TimestampType()),
    T.StructField("region", T.StringType()),
    T.StructField("actual_wind_mw", T.DoubleType()),
    T.StructField("actual_solar_mw", T.DoubleType()),
])

RENEW_FORECAST = T.StructType([
    T.StructField("interval_start_utc", T.TimestampType()),
    T.StructField("interval_end_utc", T.TimestampType()),
    T.StructField("publish_time_utc", T.TimestampType()),
    T.StructField("region", T.StringType()),
    T.StructField("wind_forecast_mw", T.DoubleType()),
    T.StructField("solar_forecast_mw", T.DoubleType()),
])

WEATHER_DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("station", T.StringType()),
    T.StructField("request_kind", T.StringType()),
    T.StructField("requested_utc", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

EQUITY_BARS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("bar_time", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

SITES = T.StructType([
    T.StructField("site_id", T.StringType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("price_location", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("station", T.StringType()),
    T.StructField("tz", T.StringType()),
])

# The eleven hourly weather measures, in US units, in feature-table order.
WEATHER_MEASURES = ["temp", "dew", "humidity", "precip", "snow", "windspeed",
                    "pressure", "cloudcover", "visibility", "solarradiation",
                    "solarenergy"]

# Numbers in payloads are read as text and cast one by one, so that a measure that
# is no number becomes null instead of spoiling its document.
WEATHER_HOUR = T.StructType(
    [
        T.StructField("datetime", T.StringType()),
        T.StructField("datetimeEpoch", T.StringType()),
    ]
    + [T.StructField(m, T.StringType()) for m in WEATHER_MEASURES]
)

WEATHER_DAY = T.StructType([
    T.StructField("datetime", T.StringType()),
    T.StructField("tempmax", T.StringType()),
    T.StructField("tempmin", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("hours", T.ArrayType(WEATHER_HOUR)),
])

# Column that receives the raw text of a payload that is not well-formed JSON.
CORRUPT_RECORD = "_corrupt_record"

WEATHER_PAYLOAD = T.StructType([
    T.StructField("queryCost", T.StringType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("resolvedAddress", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("tzoffset", T.StringType()),
    T.StructField("days", T.ArrayType(WEATHER_DAY)),
    T.StructField(CORRUPT_RECORD, T.StringType()),
])

TABLES = {
    "rt_prices": RT_PRICES,
    "da_prices": DA_PRICES,
    "load_forecast": LOAD_FORECAST,
    "renew_actuals": RENEW_ACTUALS,
    "renew_forecast": RENEW_FORECAST,
    "weather_docs": WEATHER_DOCS,
    "equity_bars": EQUITY_BARS,
    "sites": SITES,
}
