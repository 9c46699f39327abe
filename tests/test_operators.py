"""Series operators on small hand-built inputs, including nulls, NaN and ties."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, spark_rows
from gridloom.operators import sequences
from gridloom.operators.dedup import keep_first, keep_last, latest_vintage, one_per_key
from gridloom.operators.fill import (backward_fill, fill_forward_then_backward, forward_fill,
                                     hourly_spine, reindex_to_spine)
from gridloom.operators.ordering import first_n, last_n, sort_by_time
from gridloom.operators.profile import null_counts, time_range
from gridloom.operators.sequences import sliding_sequences
from gridloom.operators.series import (align_feeds, drop_incomplete, hourly_mean,
                                       priority_union, split_at)

import pandas as pd

UTC = dt.timezone.utc
NAN = float("nan")


def h(n: int) -> dt.datetime:
    """The n-th hour of a fixed day, UTC."""
    return dt.datetime(2024, 11, 12, tzinfo=UTC) + dt.timedelta(hours=n)


def test_hourly_mean_skips_nan_and_null_times(spark):
    rows = [("a", h(1), 10.0), ("a", h(1) + dt.timedelta(minutes=15), 20.0),
            ("a", h(1) + dt.timedelta(minutes=30), NAN), ("a", h(1) + dt.timedelta(minutes=45), 30.0),
            ("a", None, 99.0), ("b", h(2), None)]
    df = spark.createDataFrame(rows, "k string, t timestamp, v double")
    out = {(r.k, r.date): r.v for r in hourly_mean(df, ["v"], ["k"], "t").collect()}
    assert len(out) == 2
    assert out[("a", h(1).replace(tzinfo=None))] == pytest.approx(20.0)
    assert out[("b", h(2).replace(tzinfo=None))] is None


def test_split_at_partitions_rows_with_a_time(spark):
    df = spark.createDataFrame([(h(1),), (h(2),), (h(3),), (None,)], "date timestamp")
    past, future = split_at(df, h(2))
    assert past.count() == 2 and future.count() == 1


def test_priority_union_takes_whole_rows(spark):
    schema = "location string, date timestamp, lmp double"
    rt = spark.createDataFrame([("x", h(1), 10.0), ("x", h(2), None)], schema)
    da = spark.createDataFrame([("x", h(1), 1.0), ("x", h(2), 2.0), ("x", h(3), 3.0)], schema)
    latest = spark.createDataFrame([("x", h(3), 7.0), ("x", h(4), 8.0)], schema)
    out = priority_union([(1, rt), (2, da), (3, latest)], ["location", "date"])
    got = sorted((r.date, r.lmp, r.rank) for r in out.collect())
    assert [(g[1], g[2]) for g in got] == [(10.0, 1), (None, 1), (3.0, 2), (8.0, 3)]


def test_keep_first_and_last_follow_order_not_position(spark):
    rows = [("r", h(1), 5, "late"), ("r", h(1), 1, "early"), ("r", h(2), 3, "only")]
    df = spark.createDataFrame(rows, "k string, date timestamp, o int, v string").repartition(3)
    first = {r.date: r.v for r in keep_first(df, ["k", "date"], ["o"]).collect()}
    last = {r.date: r.v for r in keep_last(df, ["k", "date"], ["o"]).collect()}
    assert first[h(1).replace(tzinfo=None)] == "early"
    assert last[h(1).replace(tzinfo=None)] == "late"


def test_latest_vintage_ignores_arrival_order_and_future_vintages(spark):
    rows = [("a", h(5), h(2), 2.0), ("a", h(5), h(1), 1.0), ("a", h(5), h(9), 9.0),
            ("a", h(5), h(2), 2.0)]
    df = spark.createDataFrame(rows, "area string, t timestamp, published timestamp, v double")
    out = latest_vintage(df, ["area", "t"], "published", as_of=h(3)).collect()
    assert [(r.v) for r in out] == [2.0]


def test_one_per_key_is_deterministic(spark):
    rows = [("a", h(1), 2.0), ("a", h(1), 1.0), ("b", h(1), None)]
    df = spark.createDataFrame(rows, "k string, date timestamp, v double")
    a = sorted(map(tuple, one_per_key(df.repartition(2), ["k", "date"]).collect()))
    b = sorted(map(tuple, one_per_key(df.coalesce(1), ["k", "date"]).collect()))
    assert a == b and len(a) == 2


def test_align_feeds_drops_missing_hours_and_multiplies_repeats(spark):
    def feed(name, hours):
        return spark.createDataFrame([("s", h(i), float(i)) for i in hours],
                                     f"site string, date timestamp, {name} double")
    out = align_feeds([feed("a", [1, 2]), feed("b", [2, 3]), feed("c", [2, 2]), feed("d", [2])],
                      ["site", "date"])
    assert [r.date for r in out.collect()] == [h(2).replace(tzinfo=None)] * 2


def test_uniqueness_checks_raise_on_repeated_keys(spark):
    df = spark.createDataFrame([("s", h(1), 1.0), ("s", h(1), 2.0)],
                               "site string, date timestamp, a double")
    with pytest.raises(ValueError, match="repeats key"):
        align_feeds([df, df], ["site", "date"], check_unique=True)
    with pytest.raises(ValueError, match="repeats key"):
        reindex_to_spine(df, df.select("site", "date"), ["site", "date"], check_unique=True)
    assert align_feeds([df.limit(1), df.limit(1)], ["site", "date"], check_unique=True).count() == 1


def test_spine_both_ends_and_reversed_bounds(spark):
    series = spark.createDataFrame([("T",), ("U",)], "ticker string")
    spine = hourly_spine(series, dt.datetime(2025, 6, 12), dt.datetime(2025, 6, 20), wall_clock=True)
    assert spine.count() == 2 * 193
    assert spine.select("date").distinct().count() == 193
    empty = hourly_spine(series, dt.datetime(2025, 6, 20), dt.datetime(2025, 6, 12), wall_clock=True)
    assert empty.count() == 0


def test_reindex_and_fills(spark):
    series = spark.createDataFrame([("T",)], "ticker string")
    start = dt.datetime(2024, 11, 4, 1)
    spine = hourly_spine(series, start, start + dt.timedelta(hours=4), wall_clock=True)
    bars = spark.createDataFrame(
        [("T", start + dt.timedelta(hours=1), 5.0), ("T", start + dt.timedelta(hours=3), 7.0),
         ("T", start + dt.timedelta(hours=9), 99.0)],
        "ticker string, date timestamp_ntz, close double")
    placed = reindex_to_spine(bars, spine, ["ticker", "date"])

    def ordered(df, c):
        return [r[c] for r in df.orderBy("date").collect()]

    assert ordered(placed, "close") == [None, 5.0, None, 7.0, None]
    assert ordered(forward_fill(placed, ["close"], ["ticker"], "date"), "close") == \
        [None, 5.0, 5.0, 7.0, 7.0]
    assert ordered(backward_fill(placed, ["close"], ["ticker"], "date"), "close") == \
        [5.0, 5.0, 7.0, 7.0, None]
    assert ordered(fill_forward_then_backward(placed, ["close"], ["ticker"], "date"), "close") == \
        [5.0, 5.0, 5.0, 7.0, 7.0]


def test_fills_keep_observed_values_per_series(spark):
    rows = [("a", h(i), float(i) if i % 3 == 0 else None) for i in range(12)]
    rows += [("b", h(i), None) for i in range(4)]
    df = spark.createDataFrame(rows, "k string, date timestamp, v double")
    out = fill_forward_then_backward(df, ["v"], ["k"], "date").collect()
    by_key = {(r.k, r.date): r.v for r in out}
    for k, t, v in rows:
        if v is not None:
            assert by_key[(k, t.replace(tzinfo=None))] == v
    assert all(by_key[("b", h(i).replace(tzinfo=None))] is None for i in range(4))


def test_first_and_last_n_per_series(spark):
    rows = [("a", h(i)) for i in range(30)] + [("b", h(i)) for i in range(5)]
    df = spark.createDataFrame(rows, "site_id string, date timestamp")
    first = first_n(df, 24, ["site_id"], "date")
    last = last_n(df, 24, ["site_id"], "date")
    assert first.where("site_id = 'a'").agg(F.max("date")).first()[0] == h(23).replace(tzinfo=None)
    assert last.where("site_id = 'a'").agg(F.min("date")).first()[0] == h(6).replace(tzinfo=None)
    assert first.where("site_id = 'b'").count() == 5


def test_sort_by_time_puts_missing_last(spark):
    df = spark.createDataFrame([("b", h(2)), ("a", None), ("a", h(2)), ("c", h(1))],
                               "site_id string, date timestamp")
    out = [(r.site_id, r.date) for r in sort_by_time(df, "date", ["site_id"]).collect()]
    assert [s for s, _ in out] == ["c", "a", "b", "a"] and out[-1][1] is None


def test_drop_incomplete_drops_nan_keeps_infinity(spark):
    df = spark.createDataFrame([(1.0, 2.0), (NAN, 2.0), (None, 1.0), (float("inf"), 3.0)],
                               "a double, b double")
    assert drop_incomplete(df, ["a", "b"]).count() == 2


def test_null_counts_and_time_range(spark):
    df = spark.createDataFrame([("x", 1.0, h(1)), (None, NAN, None), ("y", None, h(3))],
                               "s string, v double, t timestamp")
    counts = {r.column_name: (r.missing, r.rows) for r in null_counts(df, ["v"]).collect()}
    assert counts == {"s": (1, 3), "v": (2, 3), "t": (1, 3)}
    rng = time_range({"all": (df, "t"), "none": (df.where("false"), "t")}).collect()
    by_name = {r.name: r for r in rng}
    assert by_name["all"].first_date == h(1).replace(tzinfo=None)
    assert by_name["all"].rows == 3 and by_name["none"].first_date is None


def test_operators_do_not_depend_on_partitioning(spark):
    rows = [("k%d" % (i % 7), h(i % 50), float(i)) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, t timestamp, v double")
    a = spark_rows(keep_last(df.repartition(1), ["k", "t"], ["v"]))
    b = spark_rows(keep_last(df.repartition(5, "v"), ["k", "t"], ["v"]))
    assert_same_rows(a, b)
    c = spark_rows(hourly_mean(df.repartition(1), ["v"], ["k"], "t"))
    d = spark_rows(hourly_mean(df.repartition(6), ["v"], ["k"], "t"))
    assert_same_rows(c, d)
    assert isinstance(c, pd.DataFrame)


def long_series(spark):
    """Made-up readings over 200 days: two series and one without a name, with
    gaps that are longer than a stretch of days."""
    rows = [(k, h(9 * i), float(i) if i % step == 0 and not 100 < i < 300 else None, [float(i)])
            for k, step in (("a", 7), ("b", 50), (None, 3)) for i in range(530)]
    return spark.createDataFrame(rows, "k string, t timestamp, v double, x array<double>")


@pytest.mark.parametrize("fill", [forward_fill, backward_fill, fill_forward_then_backward])
def test_fills_of_long_series_in_stretches_equal_whole_fills(spark, fill):
    df = long_series(spark)
    cut = fill(df, ["v"], ["k"], "t", days=10)
    assert cut.columns == df.columns
    assert_same_rows(spark_rows(cut.drop("x")), spark_rows(fill(df, ["v"], ["k"], "t").drop("x")))
    one = df.where("k = 'b'")
    assert_same_rows(spark_rows(fill(one, ["v"], [], "t").drop("x")), spark_rows(fill(one, ["v"], ["k"], "t").drop("x")))


def test_sequences_of_long_series_in_blocks_equal_whole_sequences(spark, monkeypatch):
    monkeypatch.setattr(sequences._overlapping_blocks, "__defaults__", (30,))
    df = long_series(spark)
    for length in (1, 24, 40):
        whole = sliding_sequences(df, "x", ["k"], "t", length)
        cut = sliding_sequences(df, "x", ["k"], "t", length, days=10)
        assert cut.count() == 3 * (530 - length + 1)
        assert cut.exceptAll(whole).count() == 0
        one = sliding_sequences(df.where("k = 'a'"), "x", [], "t", length)
        assert one.exceptAll(whole.where("k = 'a'").drop("k")).count() == 0 and one.count() == 530 - length + 1
    few = df.where("k = 'a'").limit(5)
    assert sliding_sequences(few, "x", [], "t").count() == 0


def test_filling_both_ways_sorts_once(spark):
    rows = [("a", 1, None), ("a", 2, 5.0), ("a", 3, None), ("a", 4, 7.0), ("b", 1, None), ("b", 2, None)]
    out = fill_forward_then_backward(spark.createDataFrame(rows, "k string, t int, v double"), ["v"], ["k"], "t")
    assert [r.v for r in out.orderBy("k", "t").collect()] == [5.0, 5.0, 5.0, 7.0, None, None]
    assert out._jdf.queryExecution().toString().split("== Physical Plan ==")[1].split("== Initial Plan ==")[0].count("Sort [") == 1
