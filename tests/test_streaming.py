"""Streams over small landed files."""

from __future__ import annotations

import datetime as dt

from gridloom.schemas import RT_PRICES
from gridloom.plans.stores import read_audit, refresh_stores, store_paths
from gridloom.session import new_run_dir
from gridloom.sources.tables import Tables
from gridloom.streaming.jobs import (hourly_price_stream, read_hourly_prices, read_parse_counts,
                                     refresh_trigger_stream)


def test_every_batch_keeps_its_count_of_unparseable_times(spark):
    run = new_run_dir(spark, "test-parse-counts")
    before = spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        # Made-up files with 0 to 3 rows whose time is deliberately broken.
        for bad in (2, 0, 3, 1):
            rows = [("2024-11-03T01:15:00-05:00", "A", "Resource Node", "H", "REAL_TIME_15_MIN", float(bad))]
            rows += [("n/a", "A", "Resource Node", "H", "REAL_TIME_15_MIN", 9.0)] * bad
            spark.createDataFrame(rows, RT_PRICES).coalesce(1).write.mode("append").parquet(f"{run}/landed")
        hourly_price_stream(spark, f"{run}/landed", f"{run}/store", f"{run}/checkpoint")
    finally:
        spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", before)
    counts = read_parse_counts(spark, f"{run}/store").orderBy("batch_id").collect()
    assert [r.unparseable for r in counts] == [2, 0, 3, 1]
    assert [(r.location, r.spp_mean, r.n_rows) for r in read_hourly_prices(spark, f"{run}/store").collect()] == [("A", 1.5, 4)]


def test_hourly_prices_write_changed_hours_only(spark):
    run = new_run_dir(spark, "test-changed-hours")
    # Made-up prices; the second file corrects one of two locations.
    for prices in ({"A": 1.0, "B": 5.0}, {"A": 2.0}):
        rows = [("2024-11-03T01:15:00-05:00", location, "Resource Node", "H", "REAL_TIME_15_MIN", spp) for location, spp in prices.items()]
        spark.createDataFrame(rows, RT_PRICES).coalesce(1).write.mode("append").parquet(f"{run}/landed")
        hourly_price_stream(spark, f"{run}/landed", f"{run}/store", f"{run}/checkpoint")
    written = spark.read.parquet(f"{run}/store").select("batch_id", "location").collect()
    assert sorted(map(tuple, written)) == [(0, "A"), (0, "B"), (1, "A")]
    means = read_hourly_prices(spark, f"{run}/store").select("location", "spp_mean", "n_rows").collect()
    assert sorted(map(tuple, means)) == [("A", 1.5, 2), ("B", 5.0, 1)]


def test_replayed_refresh_trigger_repeats_no_audit_row(spark, small):
    run = new_run_dir(spark, "test-replayed-trigger")
    spark.createDataFrame([('{"as_of": "2024-11-12T20:30:00Z"}',)], "value string").write.text(f"{run}/ticks")
    audits = []
    for checkpoint in ("first", "replay"):  # a new checkpoint knows of no finished trigger
        refresh_trigger_stream(spark, Tables(spark, small), f"{run}/ticks", f"{run}/stores", f"{run}/{checkpoint}")
        audits.append(sorted(read_audit(spark, store_paths(f"{run}/stores")["audit"]).collect()))
    assert [r.store for r in audits[0]] == ["forecast", "past"] and audits[0] == audits[1]


def test_waiting_refresh_triggers_share_one_pass_and_run_in_order(spark, small, monkeypatch):
    run = new_run_dir(spark, "test-waiting-triggers")
    for hour in (20, 18, 19):
        spark.createDataFrame([(f'{{"as_of": "2024-11-12T{hour}:30:00Z"}}',)], "value string").write.mode("append").text(f"{run}/ticks")
    one_by_one = f"{run}/one-by-one"
    for hour in (18, 19, 20):
        refresh_stores(spark, Tables(spark, small), one_by_one, dt.datetime(2024, 11, 12, hour, 30, tzinfo=dt.timezone.utc))
    reads = []
    monkeypatch.setattr(Tables, "rt_prices", lambda self: reads.append(1) or self.read("rt_prices"))
    refresh_trigger_stream(spark, Tables(spark, small), f"{run}/ticks", f"{run}/stores", f"{run}/checkpoint")
    assert len(reads) <= 2  # Once for each of the two tables, however many triggers wait.
    audits = [sorted(read_audit(spark, store_paths(root)["audit"]).collect()) for root in (one_by_one, f"{run}/stores")]
    assert len(audits[0]) == 6 and audits[0] == audits[1]
