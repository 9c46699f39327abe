"""Weather payload parsing and flattening on small made-up payloads."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from gridloom.plans.feeds import weather_feed
from gridloom.sources.weather import flatten_hours, invalid_payloads, latest_requests, payload_summary

UTC = dt.timezone.utc
DOCS = "doc_id bigint, station string, request_kind string, requested_utc timestamp, payload string"


def payload(days, tz="America/Chicago"):
    # A made-up weather service response for the test.
    return json.dumps({"queryCost": 1, "timezone": tz, "days": days})


def hour(text, temp, epoch=None):
    out = {"datetime": text, "temp": temp}
    if epoch is not None:
        out["datetimeEpoch"] = epoch
    return out


def docs(spark):
    at = dt.datetime(2024, 11, 3, 12, tzinfo=UTC)
    rows = [
        (1, "w1", "yesterday", at, payload([
            {"datetime": "2024-11-03", "hours": [hour("00:00:00", 50.0), hour("01:00:00", 51.0),
                                                 hour("01:00:00", 52.0), hour("02:00:00", None)]},
            {"datetime": "2024-11-04"}])),
        (2, "w1", "next7days", at, payload([{"datetime": "2024-11-04", "hours": [
            hour("00:00:00", 40.0, 1730700000)]}])),
        (3, "w2", "yesterday", at, '{"queryCost":1,"days":[{"datetime":"2024-11-03","hours":['),
        (4, "w2", "next7days", at, '{"error": "bad request"}'),
        (5, "w3", "yesterday", at, payload([])),
    ]
    return spark.createDataFrame(rows, DOCS)


def test_summary_marks_cut_off_and_error_payloads(spark):
    out = {r.doc_id: r for r in payload_summary(docs(spark)).collect()}
    assert (out[1].valid, out[1].n_days, out[1].n_hours, out[1].timezone) == \
        (True, 2, 4, "America/Chicago")
    assert (out[3].valid, out[3].n_days, out[3].n_hours, out[3].timezone) == (False, 0, 0, None)
    assert out[4].valid is False and out[5].valid is True and out[5].n_days == 0
    bad = {r.doc_id: r.reason for r in invalid_payloads(docs(spark)).collect()}
    assert bad == {3: "malformed json", 4: "no days"}


def test_flatten_one_row_per_hour_entry_with_repeated_hour_null(spark):
    rows = flatten_hours(docs(spark)).orderBy("doc_id", "hour_text").collect()
    assert [(r.doc_id, r.hour_text) for r in rows] == [
        (1, "00:00:00"), (1, "01:00:00"), (1, "01:00:00"), (1, "02:00:00"), (2, "00:00:00")]
    assert [r.date is None for r in rows] == [False, True, True, False, False]
    assert rows[4].epoch == 1730700000 and rows[0].epoch is None
    assert rows[3].temp is None


def test_weather_feed_takes_newest_request_and_drops_null_times(spark):
    base = docs(spark)
    earlier = base.where("doc_id = 1").withColumn("doc_id", F.lit(9).cast("bigint")).withColumn(
        "requested_utc", F.col("requested_utc") - F.expr("INTERVAL 1 DAY"))
    feed = weather_feed(base.unionByName(earlier), dt.datetime(2024, 11, 5, tzinfo=UTC))
    rows = feed.where("station = 'w1'").collect()
    assert len(rows) == 3 and all(r.is_past for r in rows)


def test_payload_files_read_with_declared_schema(spark):
    from gridloom.session import new_run_dir
    from gridloom.sources.weather import read_payload_files
    folder = new_run_dir(spark, "test-weather-files")
    good = payload([{"datetime": "2024-11-04", "hours": [hour("00:00:00", 40.0)]}])
    # One made-up response per file: a good one and one cut off mid-text.
    for i, text in enumerate([good, '{"queryCost": 1, "days": [']):
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{folder}/{i}")
    read = read_payload_files(spark, f"{folder}/*")
    assert sorted(r.valid for r in read.collect()) == [False, True]
    hours = flatten_hours(read.withColumn("doc_id", F.lit(1)).withColumn("station", F.lit("w"))
                          .withColumn("request_kind", F.lit("next7days")))
    assert hours.count() == 1


def test_bad_measure_costs_only_itself_and_text_after_the_object_is_invalid(spark):
    at = dt.datetime(2024, 11, 3, 12, tzinfo=UTC)
    good = payload([{"datetime": "2024-11-04", "hours": [hour("00:00:00", 40.5)]}])
    # Made-up damage: a measure given as words, and text or an object after the payload.
    rows = [(1, "w", "yesterday", at, good.replace("40.5", '"n/a"')), (2, "w", "yesterday", at, good + " end"),
            (3, "w", "yesterday", at, good + good), (4, "w", "yesterday", at, f"{good},{good}"), (5, "w", "yesterday", at, good)]
    made = spark.createDataFrame(rows, DOCS)
    assert {r.doc_id for r in payload_summary(made).where("valid").collect()} == {1, 5}
    assert {r.doc_id: r.temp for r in flatten_hours(made).collect()} == {1: None, 5: 40.5}


def test_payload_scan_is_limited_to_recent_requests(spark, small):
    read = spark.read.parquet(f"{small}/weather_docs.parquet")
    plan = latest_requests(read, dt.datetime(2024, 11, 12, tzinfo=UTC))._jdf.queryExecution().executedPlan().toString()
    scan = next(x for x in plan.splitlines() if "FileScan" in x and "payload" in x.split("ReadSchema")[1])
    assert "GreaterThanOrEqual(requested_utc" in scan
