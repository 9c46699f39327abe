"""Time parsing, zones and calendar columns on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridloom.functions.calendar import calendar_columns
from gridloom.functions.time import (combine_date_time, day_window, floor_hour,
                                     localize_wall_time, parse_lenient_timestamp,
                                     parse_offset_timestamp, strip_zone, to_wall_clock, utc)

UTC = dt.timezone.utc


def _utc(*args):
    return dt.datetime(*args, tzinfo=UTC)


def _collect_utc(df, col):
    # Spark returns naive datetimes in the driver's zone; compare through epoch micros.
    return [None if r[0] is None else dt.datetime(1970, 1, 1, tzinfo=UTC)
            + dt.timedelta(microseconds=r[0])
            for r in df.select(F.unix_micros(col)).collect()]


def test_offset_parse_is_strict_per_row(spark):
    rows = [("2024-11-03T01:15:00-05:00",), ("2024-11-03 06:15:00Z",), ("2024-13-03T01:15:00-05:00",),
            ("NaT",), ("",), ("n/a",), ("2024-11-03",), ("2024-11-03T01:15:00",), (None,)]
    df = spark.createDataFrame(rows, "t string").withColumn("p", parse_offset_timestamp("t"))
    got = _collect_utc(df, "p")
    assert got == [_utc(2024, 11, 3, 6, 15), _utc(2024, 11, 3, 6, 15), None, None, None, None,
                   None, None, None]


def test_lenient_parse_reads_naive_text_as_utc(spark):
    rows = [("2024-01-15 18:59:59",), ("2024-11-03T01:15:00-05:00",), ("x",)]
    df = spark.createDataFrame(rows, "t string").withColumn(
        "d", floor_hour(parse_lenient_timestamp("t")))
    assert _collect_utc(df, "d") == [_utc(2024, 1, 15, 18), _utc(2024, 11, 3, 6), None]


@pytest.mark.parametrize("wall, expected", [
    ("2024-03-10 01:30:00", _utc(2024, 3, 10, 7, 30)),
    ("2024-03-10 02:00:00", _utc(2024, 3, 10, 8)),   # skipped: end of the gap
    ("2024-03-10 02:30:00", _utc(2024, 3, 10, 8)),
    ("2024-03-10 03:00:00", _utc(2024, 3, 10, 8)),
    ("2024-11-03 00:59:59", _utc(2024, 11, 3, 5, 59, 59)),
    ("2024-11-03 01:00:00", None),                   # occurs twice
    ("2024-11-03 01:59:59", None),
    ("2024-11-03 02:00:00", _utc(2024, 11, 3, 8)),
])
def test_localize_chicago_daylight_saving(spark, wall, expected):
    df = spark.createDataFrame([(wall,)], "w string").select(
        localize_wall_time(F.col("w").cast("timestamp_ntz"), "America/Chicago").alias("i"))
    assert _collect_utc(df, "i") == [expected]


def test_localize_with_zone_per_row_and_null_wall(spark):
    rows = [("2024-11-03 01:00:00", "America/Phoenix"), ("2024-11-03 01:00:00", "America/New_York"),
            (None, "America/Chicago")]
    df = spark.createDataFrame(rows, "w string, tz string").select(
        localize_wall_time(F.col("w").cast("timestamp_ntz"), F.col("tz")).alias("i"))
    assert _collect_utc(df, "i") == [_utc(2024, 11, 3, 8), None, None]


def test_wall_clock_and_strip_zone(spark):
    df = spark.createDataFrame([(_utc(2024, 11, 3, 6, 15),), (_utc(2024, 11, 3, 7, 15),),
                                (_utc(2024, 11, 1, 13, 30),), (_utc(2024, 11, 4, 14, 30),)],
                               "ts timestamp")
    walls = [r[0] for r in df.select(to_wall_clock("ts", "America/Chicago")).collect()]
    assert walls[0] == walls[1] == dt.datetime(2024, 11, 3, 1, 15)
    ny = [r[0] for r in df.select(strip_zone("ts", "America/New_York")).collect()]
    assert ny[2] == dt.datetime(2024, 11, 1, 9, 30) and ny[3] == dt.datetime(2024, 11, 4, 9, 30)


def test_combine_date_time_null_and_bad_parts(spark):
    rows = [("2024-10-19", "00:00:00"), (None, "01:00:00"), ("2024-10-19", None),
            ("2024-10-19", "25:00:00")]
    df = spark.createDataFrame(rows, "d string, t string").select(combine_date_time("d", "t"))
    assert [r[0] for r in df.collect()] == [dt.datetime(2024, 10, 19), None, None, None]


def test_calendar_on_fixed_clock(spark):
    df = spark.createDataFrame([(_utc(2024, 1, 1, 4),), (_utc(2024, 1, 15, 18),)], "date timestamp")
    out = df.withColumns(calendar_columns(F.col("date"))).collect()
    first = out[0]
    assert (first.year, first.month, first.day, first.dayofweek, first.hour, first.is_weekend) == \
        (2023, 12, 31, 6, 23, 1)
    assert first.hour_sin == pytest.approx(-0.258819, abs=1e-6)
    assert out[1].hour == 13


def test_day_window_bounds():
    start, end = day_window(utc("2024-11-12T20:30:00Z"), "America/Chicago", back=1, ahead=0)
    assert (start, end) == (_utc(2024, 11, 11, 6), _utc(2024, 11, 13, 6))
    start, end = day_window(utc("2024-11-12T20:30:00Z"), "-05:00", back=0, ahead=7)
    assert (start, end) == (_utc(2024, 11, 12, 5), _utc(2024, 11, 20, 5))


def test_explicit_format_and_standardize_time(spark):
    from gridloom.functions.time import parse_timestamp, standardize_time
    df = spark.createDataFrame([("2024-11-03 01:15:00-05:00",), ("2024-11-03T01:15",)], "t string")
    got = _collect_utc(df.select(parse_timestamp("t", "yyyy-MM-dd HH:mm:ssXXX").alias("p")), "p")
    assert got == [_utc(2024, 11, 3, 6, 15), None]
    texts = spark.createDataFrame([("2024-01-15 18:59:59",), ("2024-11-03T01:15:00-05:00",),
                                   ("x",)], "date string")
    assert _collect_utc(standardize_time(texts), "date") == \
        [_utc(2024, 1, 15, 18), _utc(2024, 11, 3, 6), None]
    naive = spark.createDataFrame([(dt.datetime(2024, 1, 15, 18, 59),)], "date timestamp_ntz")
    assert _collect_utc(standardize_time(naive), "date") == [_utc(2024, 1, 15, 18)]
