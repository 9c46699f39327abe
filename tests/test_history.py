"""Work that covers many runs: stores brought up to date, backtests, gaps, costs."""

from __future__ import annotations

import datetime as dt

from frames import assert_same_rows, spark_rows
from pyspark.sql import functions as F

from gridloom import jobs
from gridloom.operators.gaps import missing_ranges
from gridloom.plans.backtest import sums_by_run
from gridloom.plans.history import daily_runs, feature_history
from gridloom.plans.restate import change_log, restate_store
from gridloom.plans.settlement import site_energy_cost
from gridloom.plans.stores import merge_append, read_store
from gridloom.sources.tables import Tables


def at(hour: int, day: int = 5) -> dt.datetime:
    return dt.datetime(2024, 11, day, hour, tzinfo=dt.timezone.utc)


def test_other_runs_leave_a_runs_rows_as_they_are(spark, small):
    runs = daily_runs(dt.date(2024, 11, 2), dt.date(2024, 11, 5))
    for past in (True, False):
        both = feature_history(Tables(spark, small), [*runs, runs[1] + dt.timedelta(hours=3)], past)
        alone = feature_history(Tables(spark, small), runs[1:2], past)
        assert_same_rows(spark_rows(both.where(F.col("as_of") == F.lit(runs[1]))), spark_rows(alone))
        assert alone.count() > 0


def test_restating_changes_values_only_and_is_done_once(spark, tmp_path):
    fields = "site_id string, date timestamp, coast double, lmp double, note string"
    old = spark.createDataFrame([("a", at(1), 1.0, None, "x"), ("a", at(2), 2.0, 5.0, "x"), ("b", at(1, 6), 3.0, 1.0, "x"), ("c", at(1), 7.0, 7.0, "x")], fields)
    new = spark.createDataFrame([("a", at(1), 1.5, 4.0, "y"), ("a", at(2), 2.0 + 1e-12, None, "y"), ("b", at(1, 6), 3.0, 1.0, "x"), ("d", at(1), 9.0, 9.0, "x")], fields)
    store, log = str(tmp_path / "store"), str(tmp_path / "log")
    merge_append(spark, store, old, str(tmp_path / "staging"))
    changes = restate_store(spark, store, new, log, "first", columns=["coast", "lmp"])
    found = {(r.site_id, r.date.hour, r.column_name, r.stored_value, r.restated_value) for r in changes.collect()}
    assert found == {("a", 1, "coast", 1.0, 1.5), ("a", 1, "lmp", None, 4.0), ("a", 2, "lmp", 5.0, None)}
    rows = {(r.site_id, r.date.day, r.coast, r.lmp, r.note) for r in read_store(spark, store, old.schema).collect()}
    assert rows == {("a", 5, 1.5, 4.0, "y"), ("a", 5, 2.0 + 1e-12, None, "y"), ("b", 6, 3.0, 1.0, "x"), ("c", 5, 7.0, 7.0, "x")}
    assert restate_store(spark, store, new, log, "second", columns=["coast", "lmp"]).count() == 0
    # Under its own label a finished restatement still has its log.
    assert restate_store(spark, store, new, log, "first", columns=["coast", "lmp"]).count() == 3
    assert change_log(old, old, columns=["coast", "lmp"]).count() == 0


def test_missing_ranges_by_hand(spark):
    covered = spark.createDataFrame([("a", at(h)) for h in (2, 3, 3, 6, 23)] + [("full", at(h)) for h in range(1, 8)], "k string, t timestamp")
    series = spark.createDataFrame([("a",), ("full",), ("none",)], "k string")
    rows = missing_ranges(covered, series, ["k"], "t", at(1), at(7)).collect()
    found = {(r.k, r.first_hour.hour, r.last_hour.hour, r.hours) for r in rows}
    assert found == {("a", 1, 1, 1), ("a", 4, 5, 2), ("a", 7, 7, 1), ("none", 1, 7, 7)}


def test_energy_cost_by_hand(spark):
    sites = spark.createDataFrame([("s", "area", "hub")], "site_id string, area string, price_location string")

    def cost(planned, rt):
        day = dt.date(2024, 11, 5)
        load = spark.createDataFrame([("area", at(12), day, planned, 10.0), ("area", at(13), day, None, 10.0)],
                                     "area string, date timestamp, market_day date, planned double, actual double")
        prices = [spark.createDataFrame([("hub", at(h), p) for h in (12, 13)], "location string, date timestamp, price double") for p in (20.0, rt)]
        row = site_energy_cost(sites, load, *prices).collect()
        assert len(row) == 1 and row[0].hours == 1 and row[0].actual_mwh == 10.0
        return row[0].cost, row[0].spot_cost

    assert cost(8.0, 50.0) == (8 * 20 + 2 * 50, 500.0)
    assert cost(12.0, -5.0) == (12 * 20 + 2 * 5, -50.0)
    assert cost(10.0, 50.0)[0] == cost(10.0, 9999.0)[0] == 200.0


def test_backtest_beats_the_mean_and_reads_nothing_later(spark, small):
    runs = dict(first=dt.date(2024, 10, 30), last=dt.date(2024, 11, 8))
    table = jobs.backtest_load_model(spark, small, **runs).toPandas()
    known = table[table.baseline_coast.notnull() & (table.actual_coast > 0)]
    errors = [((known[c] - known.actual_coast).abs() / known.actual_coast).mean() for c in ("predicted_coast", "baseline_coast")]
    assert errors[0] <= 0.06 and errors[0] < errors[1] and len(table) == len(table.drop_duplicates(["as_of", "site_id", "date"]))
    # A run's predictions stay the same when later runs are added.
    fewer = jobs.backtest_load_model(spark, small, runs["first"], dt.date(2024, 11, 2)).drop("actual_coast")
    same = table[table.as_of.isin(fewer.toPandas().as_of)].drop(columns="actual_coast")
    assert_same_rows(spark_rows(fewer), same)


def test_running_sums_read_the_store_once(spark, tmp_path):
    rows = [(at(20, 5), "a", at(1), 10.0, 1, 50.0), (at(20, 7), "a", at(2, 7), 20.0, 2, 60.0), (at(20, 6), "b", at(3), 5.0, 3, None)]
    spark.createDataFrame(rows, "as_of timestamp, site_id string, date timestamp, coast double, hour int, temp double").write.parquet(str(tmp_path / "store"))
    sums = sums_by_run(spark.read.parquet(str(tmp_path / "store")), [at(20, day) for day in (5, 6, 7)])
    assert "FileScan" not in sums._jdf.queryExecution().executedPlan().toString()
    found = {(r.site_id, r.run): (r.load, r.n) for r in sums.withColumn("run", F.dayofmonth("as_of")).collect()}
    assert found == {("a", 5): (10.0, 1.0), ("a", 6): (10.0, 1.0), ("a", 7): (30.0, 2.0), ("b", 5): (0.0, 0.0), ("b", 6): (5.0, 0.0), ("b", 7): (5.0, 0.0)}


def test_unusable_weather_responses_are_counted(spark, tmp_path, caplog):
    # Made-up responses: one cut off, one error object.
    docs = [(1, "a", "yesterday", at(3), '{"days": [{"datetime"'), (2, "b", "yesterday", at(3), '{"error": "quota"}'),
            (3, "c", "yesterday", at(3), '{"timezone": "UTC", "days": []}')]
    spark.createDataFrame(docs, "doc_id long, station string, request_kind string, requested_utc timestamp, payload string").write.parquet(str(tmp_path / "weather_docs.parquet"))
    with caplog.at_level("INFO", "gridloom"):
        assert jobs.weather_feed(spark, str(tmp_path)).count() == 0
    assert "weather responses without usable hours: 2" in caplog.text
