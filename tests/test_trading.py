"""Batteries, hedges, monthly peaks and prices beyond the day-ahead market."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridloom import jobs
from gridloom.functions.time import utc
from gridloom.plans.history import Runs
from gridloom.plans.peaks import monthly_peak_alerts
from gridloom.plans.trading import best_hedge_hub, compare_with_hubs, storage_value

HOUR = dt.timedelta(hours=1)
NOON = utc("2024-11-12T12:00:00Z")
PRICES = "location string, hour timestamp, spp_mean double"


def best_by_trying(prices: list[float], charges: int) -> float:
    best = 0.0
    for moves in itertools.product((-1, 0, 1), repeat=len(prices)):
        held = list(itertools.accumulate(moves))
        if min(held) >= 0 and max(held) <= charges:
            best = max(best, sum(-p if m == 1 else 0.85 * p if m == -1 else 0 for m, p in zip(moves, prices)))
    return best


def test_battery_earns_the_most_of_all_choices(spark):
    draw = random.Random(3)
    days = {f"p{i}": [round(draw.uniform(-30, 90), 2) for _ in range(draw.randint(1, 8))] for i in range(12)}
    rows = [(name, NOON + i * HOUR, p) for name, day in days.items() for i, p in enumerate(day)] + [("p0", NOON - HOUR, None)]
    got = {r.location: r for r in storage_value(spark.createDataFrame(rows, PRICES), charges=2).collect()}
    for name, day in days.items():
        assert got[name].hours == len(day)
        assert got[name].best_profit == pytest.approx(best_by_trying(day, 2))


def test_hub_with_the_same_shape_is_the_best_hedge(spark):
    shape = [1.0, 5.0, 2.0, 9.0]
    series = {"east": shape, "west": shape[::-1], "flat": [4.0] * 4, "again": shape, "node": [10 + 2 * x for x in shape], "new": [3.0]}
    hourly = spark.createDataFrame([(name, NOON + i * HOUR, p) for name, values in series.items() for i, p in enumerate(values)], PRICES)
    hubs = spark.createDataFrame([("east",), ("west",), ("flat",), ("again",)], "location string")
    (row,) = best_hedge_hub(hourly, hubs, least_hours=4).collect()
    assert (row.location, row.hub, row.hours) == ("node", "again", 4)
    assert (row.correlation, row.hedge_ratio) == (pytest.approx(1), pytest.approx(2))


def test_locations_are_compared_over_the_hours_they_share_with_a_hub():
    draw = random.Random(5)
    series = {name: {h: draw.uniform(-20, 80) for h in range(60) if draw.random() < 0.7} for name in ("a", "b", None, "hub", "other")}
    series |= {"late": {99: 1.0}, "level": {h: 4.0 for h in range(60)}}

    def table(names, *columns):
        return pa.table(dict(zip(columns, map(list, zip(*[(name, h, p) for name in names for h, p in series[name].items()])))))

    hubs = ["hub", "other", "level"]
    rows = compare_with_hubs(table(["a", "b", None, "late"], "location", "hour", "price"), table(hubs, "hub", "hub_hour", "hub_price")).to_pylist()
    assert len(rows) == 9
    for row in rows:
        one, two = series[row["location"]], series[row["hub"]]
        x, y = np.array([(one[h], two[h]) for h in one if h in two]).T
        assert (row["hours"], row["range"]) == (len(x), pytest.approx(min(np.ptp(x), np.ptp(y))))
        if row["hub"] == "level":
            assert row["correlation"] is None and row["hedge_ratio"] is None
        else:
            assert row["correlation"] == pytest.approx(np.corrcoef(x, y)[0, 1])
            assert row["hedge_ratio"] == pytest.approx(np.cov(x, y, bias=True)[0, 1] / np.var(y))


def test_peak_is_announced_with_its_first_hour(spark):
    published = NOON - HOUR
    rows = [("a", NOON - 2 * HOUR, published, 50.0), ("a", NOON + HOUR, published, 60.0), ("a", NOON + 2 * HOUR, published, 60.0),
            ("a", NOON + HOUR, NOON + HOUR, 10.0),                       # published too late
            ("a", NOON + HOUR, NOON - HOUR / 2, None),                   # no value: the older one holds
            ("a", NOON + 24 * 30 * HOUR, published, 99.0),               # next month
            ("b", NOON, published, 60.0), ("b", NOON + HOUR, published, 60.0),  # equal is no new peak
            ("c", NOON, published, 7.0)]
    load = spark.createDataFrame(rows, "area string, interval_start_utc timestamp, publish_time_utc timestamp, system_total double")
    got = {r.area: r for r in monthly_peak_alerts(load, Runs(spark, [NOON])).withColumn("hour", F.hour("expected_hour")).collect()}
    assert [(k, r.peak_so_far, r.expected_peak, r.hour, r.is_alert) for k, r in sorted(got.items())] == [
        ("a", 50.0, 60.0, 13, True), ("b", 60.0, 60.0, 13, False), ("c", 7.0, None, None, False)]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_later_prices_are_predicted_better_than_by_the_median(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    rows = jobs.extend_price_horizon(spark, folder).checkpoint()
    known = rows.where("price_known").drop("price_known")
    table = jobs.forecast_feature_table(spark, folder)
    assert known.exceptAll(table).isEmpty() and table.exceptAll(known).isEmpty()
    assert rows.where("not price_known and lmp is null").isEmpty()
    hourly = jobs.hourly_mean(spark, folder).where("spp_mean is not null").checkpoint()
    usual = hourly.where(F.col("hour") <= F.lit(jobs.AS_OF)).groupBy("location").agg(F.median("spp_mean").alias("usual"))
    errors = (rows.where("not price_known").join(hourly.withColumnRenamed("hour", "date"), ["location", "date"]).join(usual, "location")
              .agg(F.median(F.abs(F.col("lmp") - F.col("spp_mean"))), F.median(F.abs(F.col("usual") - F.col("spp_mean")))).first())
    assert errors[0] < errors[1]
