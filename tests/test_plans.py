"""Physical plan checks: pushdown, no Python on the feature path, no
single-partition exchanges in keyed operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gridloom import jobs
from gridloom.plans.features import build_feeds
from gridloom.sources.prices import with_interval_start
from gridloom.sources.tables import Tables


def plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_publication_cut_and_window_reach_the_scan(spark, small):
    text = plan(jobs.load_feed(spark, small))
    assert "PushedFilters" in text
    assert "LessThanOrEqual(publish_time_utc" in text
    assert "GreaterThanOrEqual(interval_start_utc" in text


def test_realtime_day_window_is_a_text_range_at_the_scan(spark, small):
    text = plan(jobs.price_curve(spark, small))
    assert "GreaterThanOrEqual(time," in text and "LessThan(time," in text


def test_scans_read_only_needed_columns(spark, small):
    text = plan(jobs.load_feed(spark, small))
    assert "ReadSchema: struct<interval_start_utc:timestamp,publish_time_utc:timestamp," \
           "area:string,coast:double,system_total:double>" in text


def test_feature_tables_run_without_python(spark, small):
    for df in (jobs.past_feature_table(spark, small), jobs.forecast_feature_table(spark, small)):
        text = plan(df)
        assert "Python" not in text and "ArrowEval" not in text


def test_keyed_operators_never_collapse_to_one_partition(spark, small):
    for df in (jobs.past_feature_table(spark, small), jobs.price_curve(spark, small),
               jobs.gap_filled_hourly_prices(spark, small), jobs.equity_hourly(spark, small),
               jobs.hourly_mean(spark, small)):
        assert "SinglePartition" not in plan(df)


def test_scoring_is_the_only_python_step(spark, small):
    text = plan(jobs.score_sequences_job(spark, small))
    assert "ArrowEvalPython" in text or "MapInPandas" in text or "PythonUDF" in text


def test_feature_tables_read_no_old_prices_or_weather(spark, small):
    feeds = build_feeds(Tables(spark, small), jobs.AS_OF)
    assert "GreaterThanOrEqual(delivery_date,2024-11-11)" in plan(feeds.price)
    assert "GreaterThanOrEqual(requested_utc," in plan(feeds.weather)


def test_one_delivery_day_is_all_that_is_read(spark, small):
    day = dt.date(2024, 11, 6)
    rows = jobs.ingest_day_ahead_prices(spark, small, delivery_date=day)
    text = plan(rows)
    assert "GreaterThanOrEqual(delivery_date,2024-11-06)" in text and "LessThanOrEqual(delivery_date,2024-11-06)" in text
    whole = jobs.ingest_day_ahead_prices(spark, small).where(F.col("delivery_date") == F.lit(day))
    assert rows.count() == whole.count() > 0


def test_feature_tables_parse_only_series_of_sites(spark, small):
    t = Tables(spark, small)
    rows = with_interval_start(t.of_sites(t.rt_prices(), "location", "price_location", "time"))
    steps = plan(rows.where("interval_start is not null"))
    # A plan lists the last step first: times are tested after the join with sites.
    assert steps.index("RLIKE") < steps.index("Join")
    used = {r[0] for r in t.sites().select("price_location").collect()}
    assert {r[0] for r in build_feeds(t, jobs.AS_OF).price.select("location").distinct().collect()} <= used
