"""Feed rules on small hand-built rows: renewables hours and CSV text."""

from __future__ import annotations

import datetime as dt
import os

from gridloom.plans.feeds import renewables_actuals, renewables_forecast

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 11, 12, 20, 30, tzinfo=UTC)
HOUR = dt.datetime(2024, 11, 12, 15, tzinfo=UTC)
ACTUALS = ("interval_start_utc timestamp, interval_end_utc timestamp, publish_time_utc timestamp, "
           "region string, actual_wind_mw double, actual_solar_mw double")
FORECAST = ("interval_start_utc timestamp, interval_end_utc timestamp, publish_time_utc timestamp, "
            "region string, wind_forecast_mw double, solar_forecast_mw double")


def at(minutes: int) -> dt.datetime:
    return HOUR + dt.timedelta(minutes=minutes)


def test_actuals_average_first_then_drop_incomplete_hours(spark):
    published = at(-60)
    rows = [(at(0), at(15), published, "r", 10.0, None), (at(15), at(30), published, "r", 20.0, 4.0),
            (at(60), at(75), published, "r", float("nan"), 1.0)]
    out = renewables_actuals(spark.createDataFrame(rows, ACTUALS), AS_OF).collect()
    assert [(r.actual_wind_mw, r.actual_solar_mw) for r in out] == [(15.0, 4.0)]


def test_actuals_take_the_newest_publication_of_each_interval(spark):
    rows = [(at(0), at(15), at(-60), "r", 10.0, 1.0), (at(0), at(15), at(-30), "r", 30.0, 3.0),
            (at(0), at(15), AS_OF + dt.timedelta(hours=1), "r", 99.0, 9.0)]
    out = renewables_actuals(spark.createDataFrame(rows, ACTUALS), AS_OF).collect()
    assert [(r.actual_wind_mw, r.actual_solar_mw) for r in out] == [(30.0, 3.0)]


def test_forecast_picks_the_first_row_of_the_hour_and_drops_null_winners(spark):
    published = at(-600)
    rows = [(at(0), at(30), published, "r", 10.0, None), (at(30), at(60), published, "r", 20.0, 4.0),
            (at(60), at(90), published, "r", 5.0, 6.0), (at(90), at(120), published, "r", 7.0, None)]
    out = renewables_forecast(spark.createDataFrame(rows, FORECAST), AS_OF).collect()
    assert [(r.wind_forecast_mw, r.solar_forecast_mw) for r in out] == [(5.0, 6.0)]
