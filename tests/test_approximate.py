"""Approximate reports against exact answers computed on the same rows."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from gridloom import jobs
from gridloom.functions.time import local_date
from gridloom.sources import prices
from gridloom.sources.tables import Tables


def test_quantiles_are_within_the_rank_tolerance(spark, medium):
    approx = {(r.hub, r.day): r for r in jobs.approx_price_quantiles(spark, medium).collect()}
    rows = (prices.realtime_rows(Tables(spark, medium).rt_prices())
            .where("spp IS NOT NULL AND hub IS NOT NULL")
            .withColumn("day", local_date("interval_start", "America/Chicago")))
    groups = rows.groupBy("hub", "day").agg(F.sort_array(F.collect_list("spp")).alias("v"))
    for g in groups.collect():
        n = len(g.v)
        got = approx[(g.hub, g.day)]
        assert got.n_prices == n
        for q, value in ((0.5, got.p50), (0.95, got.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(g.v) if x == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_distinct_counts_are_within_five_percent(spark, medium):
    approx = {(r.hub, r.day): r.locations for r in jobs.approx_series_counts(spark, medium).collect()}
    rows = (prices.realtime_rows(Tables(spark, medium).rt_prices())
            .withColumn("day", local_date("interval_start", "America/Chicago")))
    exact = rows.groupBy("hub", "day").agg(F.count_distinct("location").alias("n")).collect()
    assert len(exact) == len(approx)
    misses = sum(1 for r in exact if abs(approx[(r.hub, r.day)] - r.n) > 0.05 * r.n)
    assert misses <= len(exact) / 20


def test_ingest_quarantines_exactly_the_unparseable_rows(spark, small):
    landed = jobs.ingest_realtime_prices(spark, small).count()
    raw = Tables(spark, small).rt_prices()
    assert landed + prices.realtime_quarantine(raw).count() == raw.count()
    assert os.path.basename(small) == "sf0.001"
