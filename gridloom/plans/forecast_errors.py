"""What earlier forecasts got wrong, used to correct and to bound the next ones.

Both jobs serve many runs in one plan. Each run learns only from what was published
by its ``as_of``, and other runs never change its rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.functions.time import FEATURE_CLOCK, MARKET_TZ, local_date, nan_to_null
from gridloom.plans.history import INTERVAL, PUBLISHED, Runs, load_history, renewables_history
from gridloom.plans.settlement import planned_and_actual_load
from gridloom.sources.tables import Tables

#: Local days before a run that solar corrections are learned from.
LEARNED_DAYS = 4
#: Hours before a run whose mean error is taken off the wind forecast.
WIND_HOURS = 6


def correct_renewables(tables: Tables, as_ofs: Sequence[dt.datetime]) -> DataFrame:
    """Every run's later wind and solar forecasts, copied and corrected.

    Wind errors last for days, so the mean error of a region's last hours is taken off.
    Solar errors follow the sun: the forecast curve is too high or low, or early or
    late. Its smoothed level and its slope are weighted by least squares over the
    last days. A region without recent actuals keeps its wind forecast and its smoothed
    solar forecast. Columns: ``as_of, region, date``, the forecasts,
    ``wind_corrected_mw, solar_corrected_mw``, neither below 0.
    """
    runs = Runs(tables.spark, as_ofs, forecast=(FEATURE_CLOCK, LEARNED_DAYS, 7), actuals=(FEATURE_CLOCK, LEARNED_DAYS, 0))
    rows = (renewables_history(tables, runs, past=False)
            .join(renewables_history(tables, runs, past=True), ["as_of", "region", "date"], "left"))
    # One region's hours of some twelve days.
    region = Window.partitionBy("as_of", "region")
    in_time, solar = region.orderBy("date"), F.col("solar_forecast_mw")
    before, after = [F.coalesce(near("solar_forecast_mw").over(in_time), solar) for near in (F.lag, F.lead)]
    rows = rows.withColumns({"level": (before + 2 * solar + after) / 4, "slope": (after - before) / 2})
    rows = rows.withColumn("error", F.col("actual_solar_mw") - F.col("level"))

    def total(x: str, y: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("error").isNotNull(), F.col(x) * F.col(y))).over(region), F.lit(0.0))

    wind_error = F.col("actual_wind_mw") - F.col("wind_forecast_mw")
    recent = F.col("date") > F.col("as_of") - F.expr(f"INTERVAL {WIND_HOURS} HOURS")
    rows = rows.withColumns({
        "wind_error": F.coalesce(F.avg(F.when(recent, wind_error)).over(region), F.avg(wind_error).over(region), F.lit(0.0)),
        # The added 1 keeps the weights at 0 where there is nothing to learn from.
        "ll": total("level", "level") + 1, "ss": total("slope", "slope") + 1, "ls": total("level", "slope"),
        "le": total("level", "error"), "se": total("slope", "error")}).where("date > as_of")
    size = F.col("ll") * F.col("ss") - F.col("ls") * F.col("ls")
    level = (F.col("le") * F.col("ss") - F.col("se") * F.col("ls")) / size
    slope = (F.col("se") * F.col("ll") - F.col("le") * F.col("ls")) / size
    return rows.select("as_of", "region", "date", "wind_forecast_mw", "solar_forecast_mw",
                       F.greatest(F.col("wind_forecast_mw") + F.col("wind_error"), F.lit(0.0)).alias("wind_corrected_mw"),
                       F.greatest(F.col("level") * (1 + level) + F.col("slope") * slope, F.lit(0.0)).alias("solar_corrected_mw"))


def settled_errors(load: DataFrame, settle_hours: int = 24) -> DataFrame:
    """Relative coast errors of load vintages published before their hour:
    ``lead_days, error, settled``. The truth is the last value published within
    ``settle_hours`` after the hour, at ``settled``, when the error became known."""
    settled = F.col(INTERVAL) + F.expr(f"INTERVAL {settle_hours} HOURS")
    rows = load.select("area", INTERVAL, PUBLISHED, nan_to_null("coast").alias("coast")).where(F.col("coast") > 0)
    vintages = rows.distinct().where(F.col(PUBLISHED) <= settled)
    # One hour's vintages.
    truth = F.max(F.struct(PUBLISHED, "coast")).over(Window.partitionBy("area", INTERVAL))["coast"]
    lead = F.floor((F.unix_seconds(INTERVAL) - F.unix_seconds(PUBLISHED)) / 86400).cast("int")
    return vintages.select(lead.alias("lead_days"), (truth / F.col("coast") - 1).alias("error"), settled.alias("settled")).where("lead_days >= 0")


def load_range(load: DataFrame, as_ofs: Sequence[dt.datetime], share: float = 0.8, days: int = 14) -> DataFrame:
    """Every run's later coast forecasts with the range that should hold ``share`` of
    what follows.

    The range spans the middle ``share`` of the relative errors that forecasts with the
    same lead had over the ``days`` before the run, in all areas; a lead without any
    takes the widest range of the others, or the forecast alone. Columns: ``as_of,
    area, date, lead_days, coast, low, high, later_coast``.
    """
    runs = Runs(load.sparkSession, as_ofs)
    needed = load.where((F.col(PUBLISHED) <= F.lit(runs.last)) & (F.col(INTERVAL) >= F.lit(runs.first - dt.timedelta(days=days + 2))))
    day = local_date("settled", MARKET_TZ)
    known = runs.seeing(settled_errors(needed), day, F.date_add(day, days), F.col("settled") <= F.col("as_of"))
    tail = (1 - share) / 2
    errors = known.groupBy("as_of", "lead_days").agg(F.percentile_approx("error", [tail, 1 - tail], 10_000).alias("range"))
    widest = errors.groupBy("as_of").agg(F.array(F.min(F.col("range")[0]), F.max(F.col("range")[1])).alias("widest"))
    lead = F.floor((F.unix_seconds("date") - F.unix_seconds("as_of")) / 86400).cast("int")
    later = planned_and_actual_load(load).select("area", "date", F.col("actual").alias("later_coast"))
    # Both have one row per run, or per run and lead.
    rows = (load_history(load, runs).where("date > as_of").withColumn("lead_days", lead)
            .join(F.broadcast(errors), ["as_of", "lead_days"], "left").join(F.broadcast(widest), "as_of", "left")
            .join(later, ["area", "date"], "left"))
    bounds = [F.col("coast") * (1 + F.coalesce(F.col("range")[i], F.col("widest")[i], F.lit(0.0))) for i in (0, 1)]
    return rows.select("as_of", "area", "date", "lead_days", "coast", F.least(*bounds).alias("low"),
                       F.greatest(*bounds).alias("high"), "later_coast")
