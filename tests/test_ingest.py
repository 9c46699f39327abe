"""Landed real-time rows partitioned by market day serve the price curve."""

from __future__ import annotations

from pyspark.sql import Observation
from pyspark.sql import functions as F

from frames import assert_same_rows, spark_rows
from gridloom import jobs
from gridloom.plans.feeds import price_curve
from gridloom.session import new_run_dir
from gridloom.sources import prices
from gridloom.sources.tables import Tables


def test_price_curve_reads_two_market_day_partitions(spark, medium):
    t = Tables(spark, medium)
    run = new_run_dir(spark, "test-ingest")
    prices.ingest_realtime(t.rt_prices(), f"{run}/rows")
    landed = prices.landed_rows(spark, f"{run}/rows")
    from_landed = price_curve(landed, t.da_prices(), jobs.AS_OF)
    plan = from_landed._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "market_day" in plan
    assert_same_rows(spark_rows(from_landed), spark_rows(jobs.price_curve(spark, medium)))


def test_price_curve_counts_unparseable_times_of_the_whole_feed(spark, small):
    raw = Tables(spark, small).rt_prices()
    junk = prices.with_interval_start(raw).where("interval_start is null").count()
    seen = Observation("parse")
    jobs.price_curve(spark, small, observation=seen).collect()
    assert seen.get["unparseable"] == junk > 0


def test_ingest_counts_and_keeps_quarantined_rows_in_one_pass(spark, small):
    raw = Tables(spark, small).rt_prices()
    path = f"{new_run_dir(spark, 'test-quarantine')}/rows"
    count = prices.ingest_realtime(raw.repartition(20), path)
    kept_out = prices.landed_quarantine(spark, path)
    assert_same_rows(spark_rows(kept_out), spark_rows(prices.realtime_quarantine(raw)))
    assert count == kept_out.count() > 0
    landed = prices.landed_rows(spark, path)
    assert landed.count() == raw.count() - count
    assert landed.select("market_day", F.input_file_name()).distinct().count() == landed.select("market_day").distinct().count()


def test_ingest_of_an_empty_feed(spark, small):
    path = f"{new_run_dir(spark, 'test-empty-feed')}/rows"
    assert prices.ingest_realtime(Tables(spark, small).rt_prices().where("false"), path) == 0
    assert prices.landed_rows(spark, path).count() == 0


def test_day_ahead_scan_is_bounded_by_delivery_day(spark, small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    for job in (jobs.latest_day_ahead, jobs.price_curve):
        plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
        assert "GreaterThanOrEqual(delivery_date," in plan
