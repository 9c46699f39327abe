"""Price and forecast analytics on small made-up inputs with worked answers."""

from __future__ import annotations

import datetime as dt

from gridloom.plans import analytics


def at(hour: int, minute: int = 0, day: int = 12) -> dt.datetime:
    return dt.datetime(2024, 11, day, hour, minute, tzinfo=dt.timezone.utc)


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_forecast_error_compares_vintages_with_the_final_value(spark):
    schema = "area string, interval_start_utc timestamp, publish_time_utc timestamp, coast double"
    load = spark.createDataFrame([
        ("a", at(12), at(11), 100.0),           # final value
        ("a", at(12), at(10), 90.0),            # same day: error 10
        ("a", at(12), at(10), 90.0),            # a copy counts once
        ("a", at(12), at(9), 130.0),            # same day: error 30
        ("a", at(12), at(11, day=11), 80.0),    # one day ahead: error 20
        ("a", at(12), at(10, day=11), None),    # no value, no error
        ("b", at(12), at(11), 5.0),             # a single vintage is its own final value
    ], schema)
    got = rows(analytics.forecast_error_by_lead(load), "area", "lead_days", "vintages", "mae", "mape")
    assert got == [("a", 0, 2, 20.0, 0.2), ("a", 1, 1, 20.0, 0.2)]


def test_price_spikes_exceed_the_previous_days_median(spark):
    hourly = spark.createDataFrame(
        [("x", at(h, day=12), p) for h, p in ((12, 10.0), (13, 20.0), (14, 60.0))]  # median 20
        + [("x", at(12, day=13), 60.0), ("x", at(13, day=13), 61.0), ("x", at(14, day=13), None)]
        + [("y", at(12, day=12), -5.0), ("y", at(12, day=13), 500.0)],  # no positive median
        "location string, hour timestamp, spp_mean double")
    got = rows(analytics.price_spike_hours(hourly), "location", "spp_mean", "prior_day_median", "ratio")
    assert got == [("x", 61.0, 20.0, 3.05)]


PRICES = "interval_start timestamp, location string, hub string, spp double"


def test_volatility_per_hub_and_market_day(spark):
    prices = spark.createDataFrame([
        (at(12), "n1", "H", 1.0), (at(13), "n2", "H", 3.0), (at(14), "n1", "H", 5.0),
        (at(15), "n1", "H", None), (at(12), "n3", None, 9.0),
        (at(5, day=13), "n1", "H", 7.0),  # 23:00 of the 12th in Chicago
        (at(6, day=13), "n1", "H", 8.0),
    ], PRICES)
    got = rows(analytics.price_volatility_by_hub(prices), "day", "spp_min", "spp_max", "n_prices", "spp_stddev")
    assert [r[:4] for r in got] == [(dt.date(2024, 11, 12), 1.0, 7.0, 4), (dt.date(2024, 11, 13), 8.0, 8.0, 1)]
    assert abs(got[0][4] - (20 / 3) ** 0.5) < 1e-12 and got[1][4] is None


def test_congestion_spread_is_node_minus_hub(spark):
    prices = spark.createDataFrame([
        (at(12), "H", "H", 10.0), (at(12, 15), "H", "H", 20.0),       # hub mean 15
        (at(12), "n1", "H", 18.0), (at(12, 30), "n1", "H", 22.0),     # node mean 20
        (at(12), "n2", "H", None),                                    # no price, no spread
        (at(13), "n1", "H", 30.0),                                    # no hub price in this hour
        (at(12), "n3", None, 1.0),
    ], PRICES)
    got = {r.location: (r.node_mean, r.hub_mean, r.spread) for r in analytics.congestion_spread(prices).collect()}
    assert got == {"n1": (20.0, 15.0, 5.0), "n2": (None, 15.0, None)}
