"""Store merges: the pure rules and the Parquet writers, with their laws."""

from __future__ import annotations

import datetime as dt
import glob

from pyspark.sql import functions as F

import pytest

from gridloom import jobs
from gridloom.plans import stores
from gridloom.plans.stores import (append_new_keys, merge_append, merge_replace, read_store,
                                   replace_from, rows_before_batch, upsert_latest)
from gridloom.session import new_run_dir, write_file
from gridloom.sources.tables import Tables

UTC = dt.timezone.utc
SCHEMA = "site_id string, date timestamp, v double"


def h(n: int) -> dt.datetime:
    return dt.datetime(2024, 11, 12, tzinfo=UTC) + dt.timedelta(hours=6 * n)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def values(df):
    return sorted((r.site_id, r.date, r.v) for r in df.collect())


def test_append_new_keys_stored_rows_win(spark):
    old = frame(spark, [("s", h(1), 1.0), ("s", h(2), 2.0)])
    new = frame(spark, [("s", h(2), 20.0), ("s", h(3), 30.0)])
    assert [v for _, _, v in values(append_new_keys(old, new))] == [1.0, 2.0, 30.0]


def test_replace_from_drops_old_tail_per_site(spark):
    old = frame(spark, [("s", h(i), float(i)) for i in range(1, 6)] + [("t", h(1), 9.0)])
    new = frame(spark, [("s", h(2), 20.0), ("s", h(4), 40.0)])
    got = values(replace_from(old, new))
    assert got == [("s", h(1).replace(tzinfo=None), 1.0), ("s", h(2).replace(tzinfo=None), 20.0),
                   ("s", h(4).replace(tzinfo=None), 40.0), ("t", h(1).replace(tzinfo=None), 9.0)]
    before = rows_before_batch(old, new)
    assert sorted((r.site_id, r.v) for r in before.collect()) == [("s", 1.0), ("t", 9.0)]


def test_append_writer_creates_then_appends_and_is_idempotent(spark):
    run = new_run_dir(spark, "test-append")
    store = f"{run}/past"
    old = frame(spark, [("s", h(1), 1.0), ("s", h(2), 2.0), ("s", h(2), 2.5)])
    new = frame(spark, [("s", h(2), 20.0), ("s", h(3), 30.0)])
    first = merge_append(spark, store, old, f"{run}/st1")
    assert first["action"] == "created" and first["batch_rows"] == 2
    second = merge_append(spark, store, new, f"{run}/st2")
    assert (second["action"], second["new_rows"], second["total_rows"]) == ("appended", 1, 3)
    stored = values(read_store(spark, store, old.schema))
    again = merge_append(spark, store, new, f"{run}/st3")
    assert again["new_rows"] == 0
    assert values(read_store(spark, store, old.schema)) == stored
    assert [v for _, _, v in stored][2] == 30.0


def test_replace_writer_rewrites_days_removes_emptied_and_skips_empty_batch(spark):
    run = new_run_dir(spark, "test-replace")
    store = f"{run}/forecast"
    old = frame(spark, [("s", h(i), float(i)) for i in range(1, 9)] + [("t", h(8), 8.5)])
    merge_replace(spark, store, old, f"{run}/st1")
    new = frame(spark, [("s", h(2), 20.0), ("s", h(3), 30.0)])
    fields = merge_replace(spark, store, new, f"{run}/st2")
    got = values(read_store(spark, store, old.schema))
    assert got == values(replace_from(old, new))
    assert fields["total_rows"] == len(got)
    again = merge_replace(spark, store, new, f"{run}/st3")
    assert values(read_store(spark, store, old.schema)) == got and again["action"] == "replaced"
    empty = merge_replace(spark, store, new.where("false"), f"{run}/st4")
    assert (empty["action"], empty["batch_rows"]) == ("replaced", 0)
    assert values(read_store(spark, store, old.schema)) == got


def test_merge_stopped_while_replacing_days_loses_no_rows(spark, monkeypatch):
    run = new_run_dir(spark, "test-interrupted")
    store = f"{run}/forecast"
    old = frame(spark, [("s", h(i), float(i)) for i in range(1, 9)] + [("t", h(1), 9.0), ("t", h(8), 8.5)])
    new = frame(spark, [("s", h(2), 20.0)])
    merge_replace(spark, store, old, f"{run}/st1")
    expected = values(replace_from(old, new))

    def stop_halfway(spark, store_path, staged):
        # Leaves the replaced days without the rows that must survive.
        days = spark.read.parquet(staged).where(f"{stores.DAY_MARK} is not null")
        stores._write_days(days, store_path, "overwrite")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(stores, "put_days", stop_halfway)
        with pytest.raises(RuntimeError, match="stopped"):
            merge_replace(spark, store, new, f"{run}/st2")
    assert values(read_store(spark, store, old.schema)) != expected
    merge_replace(spark, store, new.where("false"), f"{run}/st3")
    assert values(read_store(spark, store, old.schema)) == expected


def test_empty_first_batch_creates_the_store_once(spark):
    run = new_run_dir(spark, "test-empty")
    rows = frame(spark, [("s", h(1), 1.0)])
    for merge, then in ((merge_append, "appended"), (merge_replace, "replaced")):
        store = f"{run}/{then}"
        assert merge(spark, store, rows.where("false"), f"{store}-1")["action"] == "created"
        assert read_store(spark, store, rows.schema).count() == 0
        fields = merge(spark, store, rows, f"{store}-2")
        assert (fields["action"], fields["new_rows"], fields["total_rows"]) == (then, 1, 1)


def test_totals_read_changed_days_only(spark):
    run = new_run_dir(spark, "test-totals")
    for name, merge in (("past", merge_append), ("forecast", merge_replace)):
        store = f"{run}/{name}"
        merge(spark, store, frame(spark, [("s", h(i), 1.0) for i in range(12)]), f"{store}-1")
        assert merge(spark, store, frame(spark, [("s", h(12), 2.0)]), f"{store}-2")["total_rows"] == 13
        # An old day's files are deliberately broken: reading them would fail.
        for file in glob.glob(f"{store}/utc_day=2024-11-12/part-*"):
            open(file, "wb").write(b"broken for this test")
        fields = merge(spark, store, frame(spark, [("s", h(12), 3.0), ("s", h(13), 3.0), ("t", h(16), 3.0)]), f"{store}-3")
        assert fields["total_rows"] == 15 and fields["new_rows"] == (2 if name == "past" else 3)


def test_totals_are_counted_anew_if_their_file_is_cut_off(spark):
    run = new_run_dir(spark, "test-cut-totals")
    store, rows = f"{run}/past", frame(spark, [("s", h(i), 1.0) for i in range(12)] + [("s", None, 1.0)])
    merge_append(spark, store, rows, f"{run}/1")
    assert stores.total_rows(spark, store) == 13
    # Made up: what a writer that was stopped halfway leaves.
    write_file(spark, f"{store}/{stores.COUNTS}", b'{"2024-11-12": 4, "2024')
    assert stores.total_rows(spark, store) == stores.total_rows(spark, store) == 13


def test_appending_first_finishes_an_interrupted_restatement(spark):
    run = new_run_dir(spark, "test-finish-first")
    store, rows = f"{run}/past", frame(spark, [("s", h(0), 1.0)])
    merge_append(spark, store, rows, f"{run}/1")
    stores.stage_days(rows.withColumn("v", F.lit(5.0)), [h(0).date()], store, "date")
    assert merge_append(spark, store, frame(spark, [("s", h(1), 2.0)]), f"{run}/2")["total_rows"] == 2
    stores.finish_merges(spark, store)
    assert [v for _, _, v in values(read_store(spark, store, rows.schema))] == [5.0, 2.0]


def test_upsert_latest_never_lets_older_rows_win(spark):
    run = new_run_dir(spark, "test-upsert")
    store = f"{run}/latest"
    schema = "area string, t timestamp, published timestamp, v double"
    newer = spark.createDataFrame([("a", h(1), h(0), 2.0), ("a", h(2), h(0), 3.0)], schema)
    older = spark.createDataFrame([("a", h(1), h(-1), 1.0)], schema)
    upsert_latest(spark, store, newer, ["area", "t"], ["published"], "t")
    upsert_latest(spark, store, older, ["area", "t"], ["published"], "t")
    upsert_latest(spark, store, newer, ["area", "t"], ["published"], "t")
    got = sorted((r.t, r.v) for r in read_store(spark, store, newer.schema).collect())
    assert [v for _, v in got] == [2.0, 3.0]


def test_bounded_read_prunes_day_partitions_and_large_days_are_split(spark):
    run = new_run_dir(spark, "test-pruning")
    day = spark.range(200_000).selectExpr("cast(id as string) site_id", "timestamp'2024-11-12 05:00:00' date", "rand(1) v")
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        merge_append(spark, f"{run}/past", day, f"{run}/st1")
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    merge_append(spark, f"{run}/past", frame(spark, [("s", h(12), 1.0)]), f"{run}/st2")
    everything = read_store(spark, f"{run}/past", day.schema)
    assert everything.where("date < '2024-11-13'").select(F.input_file_name()).distinct().count() > 1
    recent = read_store(spark, f"{run}/past", day.schema, since=h(8))
    assert [r.site_id for r in recent.collect()] == ["s"] and everything.count() == 200_001
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "utc_day" in plan.split("PartitionFilters: [")[1].split("]")[0]

def test_backfill_reads_each_feed_once_and_equals_runs_in_order(spark, small, monkeypatch):
    t = Tables(spark, small)
    runs = [jobs.PREVIOUS_AS_OF, jobs.AS_OF]
    one_by_one, at_once = new_run_dir(spark, "one-by-one"), new_run_dir(spark, "at-once")
    for as_of in runs:
        stores.refresh_stores(spark, t, one_by_one, as_of)
    reads = []
    monkeypatch.setattr(Tables, "rt_prices", lambda self: reads.append(1) or self.read("rt_prices"))
    stores.backfill_stores(spark, t, at_once, runs[::-1])
    assert len(reads) <= 2  # Once for each of the two tables, however many runs there are.
    for name in ("past", "forecast", "audit"):
        old, new = (spark.read.parquet(stores.store_paths(root)[name]) for root in (one_by_one, at_once))
        columns = sorted(set(old.columns) - {"_day_mark"})
        rows = [sorted(map(str, df.select(*columns).collect())) for df in (old, new)]
        assert rows[0] and rows[0] == rows[1]
