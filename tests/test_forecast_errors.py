"""Corrected forecasts and load ranges against what followed."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gridloom import jobs
from gridloom.functions.time import utc
from gridloom.operators.series import hourly_mean
from gridloom.plans.forecast_errors import settled_errors
from gridloom.sources.feeds import nan_as_null


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_corrections_bring_forecasts_closer_to_actuals(spark, folder):
    corrected = jobs.correct_renewables_forecast(spark, folder).toPandas()
    measures = {"wind": "actual_wind_mw", "solar": "actual_solar_mw"}
    raw = nan_as_null(spark.read.parquet(f"{folder}/renew_actuals.parquet"))
    last = raw.groupBy("region", "interval_start_utc").agg(*[F.max_by(c, "publish_time_utc").alias(c) for c in measures.values()])
    actual = hourly_mean(last, list(measures.values()), ["region"], "interval_start_utc").dropna().toPandas()
    rows = corrected.merge(actual, on=["region", "date"])
    later = rows.date > rows.as_of + dt.timedelta(hours=24)
    for name, truth in measures.items():
        assert corrected[f"{name}_corrected_mw"].ge(0).all()
        left = (rows[f"{name}_corrected_mw"] - rows[truth]).abs()
        before = (rows[f"{name}_forecast_mw"] - rows[truth]).abs()
        assert left[~later].mean() <= 0.7 * before[~later].mean()
        assert left[later].mean() <= before[later].mean()


def test_corrected_rows_are_those_of_the_forecast_and_stand_alone(spark, small):
    day = dt.date(2024, 11, 12)
    alone = jobs.correct_renewables_forecast(spark, small, day, day)
    as_of = utc("2024-11-12T20:30:00Z")
    columns = ["region", "date", "wind_forecast_mw", "solar_forecast_mw"]
    expected = jobs.renewables_forecast(spark, small, as_of).where(F.col("date") > F.lit(as_of))
    assert sorted(map(tuple, alone.select(columns).collect())) == sorted(map(tuple, expected.select(columns).collect()))
    among = jobs.correct_renewables_forecast(spark, small).where(F.col("as_of") == F.lit(as_of))
    assert sorted(map(tuple, alone.collect())) == sorted(map(tuple, among.collect()))


def test_four_fifths_of_later_load_lie_in_the_range(spark, folder):
    rows = jobs.load_forecast_range(spark, folder).toPandas()
    assert (rows.low <= rows.high).all()
    known = rows.dropna(subset=["later_coast"])
    inside = (known.low <= known.later_coast) & (known.later_coast <= known.high)
    shares = inside.groupby(known.lead_days).agg(["mean", "size"])
    assert shares[shares["size"] >= 500]["mean"].between(0.7, 0.9).all(), shares


def test_range_rows_are_those_of_the_load_feed(spark, small):
    as_of = utc("2024-11-12T20:30:00Z")
    rows = jobs.load_forecast_range(spark, small).where(F.col("as_of") == F.lit(as_of)).select("area", "date", "coast")
    expected = jobs.load_feed(spark, small, as_of).where("not is_past").select("area", "date", "coast")
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, expected.collect()))


def test_errors_count_once_they_are_settled(spark):
    at = utc("2024-11-12T12:00:00Z")
    hours = dt.timedelta(hours=1)
    load = spark.createDataFrame([("a", at, at + 2 * hours, 110.0), ("a", at, at - 5 * hours, 100.0), ("a", at, at - 30 * hours, 88.0),
                                  ("a", at, at + 30 * hours, 500.0), ("a", at, at - 2 * hours, None)],
                                 "area string, interval_start_utc timestamp, publish_time_utc timestamp, coast double")
    got = sorted((r.lead_days, round(r.error, 6)) for r in settled_errors(load).collect())
    assert got == [(0, 0.1), (1, 0.25)]
