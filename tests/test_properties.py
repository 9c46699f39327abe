"""Laws of the operators on generated inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridloom.operators.fill import fill_forward_then_backward
from gridloom.operators.scaling import apply_min_max, fit_min_max, invert_min_max
from gridloom.operators.series import split_at
from gridloom.plans.stores import append_new_keys, replace_from

UTC = dt.timezone.utc
BASE = dt.datetime(2024, 11, 12, tzinfo=UTC)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

hours = st.integers(min_value=0, max_value=30)
values = st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False))
rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), hours, values), max_size=25)


def frame(spark, data):
    return spark.createDataFrame([(s, BASE + dt.timedelta(hours=h), v) for s, h, v in data],
                                 "site_id string, date timestamp, v double")


def keyed(df):
    return sorted((r.site_id, r.date, r.v) for r in df.collect())


@SETTINGS
@given(data=st.lists(st.tuples(st.sampled_from(["a"]), st.one_of(st.none(), hours), values),
                     max_size=20), cut=hours)
def test_split_halves_partition_rows_with_a_time(spark, data, cut):
    df = spark.createDataFrame(
        [(s, None if h is None else BASE + dt.timedelta(hours=h), v) for s, h, v in data],
        "site_id string, date timestamp, v double")
    past, future = split_at(df, BASE + dt.timedelta(hours=cut))
    timed = sum(1 for _, h, _ in data if h is not None)
    assert past.count() + future.count() == timed
    assert past.intersect(future).count() == 0


@SETTINGS
@given(old=rows, new=rows)
def test_append_keeps_stored_rows_and_is_idempotent(spark, old, new):
    old_df = frame(spark, {(s, h): (s, h, v) for s, h, v in old}.values())
    new_df = frame(spark, {(s, h): (s, h, v) for s, h, v in new}.values())
    merged = append_new_keys(old_df, new_df)
    stored = set(keyed(old_df))
    assert stored <= set(keyed(merged))
    assert keyed(append_new_keys(merged, new_df)) == keyed(merged)


@SETTINGS
@given(old=rows, new=rows)
def test_replace_is_idempotent(spark, old, new):
    old_df = frame(spark, {(s, h): (s, h, v) for s, h, v in old}.values())
    new_df = frame(spark, {(s, h): (s, h, v) for s, h, v in new}.values())
    once = replace_from(old_df, new_df)
    assert keyed(replace_from(once, new_df)) == keyed(once)


@SETTINGS
@given(data=rows)
def test_fills_never_change_observed_values(spark, data):
    unique = {(s, h): (s, h, v) for s, h, v in data}
    df = frame(spark, unique.values())
    filled = {(r.site_id, r.date): r.v for r in
              fill_forward_then_backward(df, ["v"], ["site_id"], "date").collect()}
    for s, h, v in unique.values():
        if v is not None:
            assert filled[(s, (BASE + dt.timedelta(hours=h)).replace(tzinfo=None))] == v


@SETTINGS
@given(fit=st.lists(st.floats(min_value=-1e3, max_value=1e3, allow_nan=False), min_size=1,
                    max_size=8),
       probe=st.floats(min_value=-1e3, max_value=1e3, allow_nan=False))
def test_inverting_the_scaling_returns_the_value(spark, fit, probe):
    stats = fit_min_max(spark.createDataFrame([("s", x) for x in fit], "site_id string, x double"),
                        ["x"], ["site_id"])
    scaled = apply_min_max(spark.createDataFrame([("s", [probe])], "site_id string, v array<double>"),
                           "v", stats, ["x"], ["site_id"])
    back = invert_min_max(scaled.selectExpr("site_id", "scaled[0] AS z"), "z", stats, "x",
                          ["site_id"], "x_back").first().x_back
    if max(fit) == min(fit):
        assert back == min(fit)
    else:
        assert abs(back - probe) <= 1e-6 * max(1.0, abs(probe))
