"""Warnings of a new monthly peak in load.

Grids charge large users by what they draw in the month's peak hour, so it pays to
know a day ahead whether and when the next peak comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.time import MARKET_TZ, floor_hour, local_date, local_day, local_midnight, nan_to_null
from gridloom.operators.dedup import one_per_key
from gridloom.plans.history import INTERVAL, PUBLISHED, Runs, newest_for_run, with_span


def monthly_peak_alerts(load: DataFrame, runs: Runs) -> DataFrame:
    """One row per run and area with load in the run's month of the market clock.

    An hour's load is that of the newest vintage with a value published by then.
    ``peak_so_far`` is the highest up to ``as_of``, ``expected_peak`` the highest
    later one and ``expected_hour`` its first hour; ``is_alert`` tells whether it
    exceeds all load so far. Earlier months than the first run's are not read.
    """
    month = local_midnight(local_day(runs.first, MARKET_TZ).replace(day=1), MARKET_TZ)
    rows = (load.where((F.col(PUBLISHED) <= F.lit(runs.last)) & (F.col(INTERVAL) >= F.lit(month))
                       & (F.col(INTERVAL) == floor_hour(INTERVAL)))
            .select("area", INTERVAL, PUBLISHED, nan_to_null("system_total").alias("load"))
            .where("load is not null"))
    vintages = with_span(one_per_key(rows, ["area", INTERVAL, PUBLISHED]), ["area", INTERVAL], [PUBLISHED])
    day = local_date(INTERVAL, MARKET_TZ)
    seen = runs.seeing(vintages, F.greatest(local_date(PUBLISHED, MARKET_TZ), F.trunc(day, "month").cast("date")),
                       F.least(local_date("until", MARKET_TZ), F.last_day(day)), newest_for_run(PUBLISHED))
    later = F.col(INTERVAL) > F.col("as_of")
    # Of equal loads the first hour has the greatest negated time.
    peaks = seen.groupBy("as_of", "area").agg(
        F.max(F.when(~later, F.col("load"))).alias("peak_so_far"),
        F.max(F.when(later, F.struct("load", (-F.unix_micros(INTERVAL)).alias("before")))).alias("next"))
    return peaks.select("as_of", "area", "peak_so_far", F.col("next.load").alias("expected_peak"),
                        F.timestamp_micros(-F.col("next.before")).alias("expected_hour"),
                        F.coalesce(F.col("next.load") > F.coalesce("peak_so_far", F.lit(float("-inf"))), F.lit(False)).alias("is_alert"))
