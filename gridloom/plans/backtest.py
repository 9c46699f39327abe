"""How well load predictions would have done on every past day.

Each run learns from the past store as it was then: every hour as first seen, up to
that run. Refitting from scratch would read the store once for each run. The fit only
needs sums of products, and these add up over time: rows are summed once, by site and
by the run that first saw them, and a running sum gives every run its own model.

The model is that of :func:`gridloom.plans.model.learn_coast_load`: a site's mean log
load plus effects of hour and temperature that all sites share, fitted on differences
from the site means.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.operators.dedup import keep_first
from gridloom.plans.history import feature_history, with_actual_coast
from gridloom.plans.model import REGRESSION_INPUTS, TARGET, regression_inputs
from gridloom.session import shared_dir
from gridloom.sources.tables import Tables

KEYS = ["site_id", "date"]
RIDGE = 1e-3  # by the number of rows and the spread of an input
TERMS = [*REGRESSION_INPUTS, "level"]
PAIRS = [(a, b) for i, a in enumerate(TERMS) for b in TERMS[i:]]


def sums_by_run(store: DataFrame, as_ofs: Sequence[dt.datetime]) -> DataFrame:
    """Per site and run, sums over the rows of ``store`` first seen up to that run
    (``as_of``): rows, load, inputs and their products."""
    rows = regression_inputs(store).withColumn("level", F.when(F.col(TARGET) > 0, F.log(TARGET)))
    complete = F.col("level").isNotNull() & F.col("temp").isNotNull()
    parts = {"n": F.lit(1), **{a: F.col(a) for a in TERMS}, **{f"{a}*{b}": F.col(a) * F.col(b) for a, b in PAIRS}}
    sums = rows.groupBy("site_id", "as_of").agg(
        F.sum(TARGET).alias("load"), F.count(TARGET).alias("load_rows"),
        *[F.sum(F.when(complete, value).cast("double")).alias(name) for name, value in parts.items()])
    # The sums are read twice below, and Spark would build the store anew each time.
    shared_dir(store.sparkSession)
    sums = sums.checkpoint()
    # Each site gets a row for every run, also for those that saw nothing new.
    runs = F.explode(F.array(*[F.lit(as_of) for as_of in as_ofs]))
    grid = sums.select("site_id").distinct().withColumn("as_of", runs).join(sums, ["site_id", "as_of"], "left")
    up_to = Window.partitionBy("site_id").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    return grid.select("site_id", "as_of", *[F.coalesce(F.sum(f"`{c}`").over(up_to), F.lit(0.0)).alias(c)
                                             for c in ["load", "load_rows", *parts]])


def shared_effects(sums: DataFrame) -> dict[dt.datetime, np.ndarray]:
    """Each run's effects of the inputs, from products of differences from the site
    means. One row for each run reaches the driver."""
    within = [F.sum(F.when(F.col("n") > 0, F.col(f"`{a}*{b}`") - F.col(a) * F.col(b) / F.col("n"))).alias(f"{a}*{b}") for a, b in PAIRS]
    k, out = len(REGRESSION_INPUTS), {}
    for row in sums.groupBy(F.unix_micros("as_of").alias("run")).agg(F.sum("n").alias("n"), *within).collect():
        square = np.zeros((k + 1, k + 1))
        for a, b in PAIRS:
            i, j = TERMS.index(a), TERMS.index(b)
            square[i, j] = square[j, i] = row[f"{a}*{b}"] or 0.0
        ridge = RIDGE * np.diag(np.maximum(np.diag(square)[:k], 1e-9))
        out[row["run"]] = np.linalg.solve(square[:k, :k] + ridge, square[:k, k])
    return out


def backtest_load(tables: Tables, as_ofs: Sequence[dt.datetime]) -> DataFrame:
    """Every run's predictions next to what the load turned out to be.

    One row per run, site and hour of the run's forecast table: ``as_of, site_id,
    date, predicted_coast, baseline_coast`` (the site's mean load in the run's past
    store) and ``actual_coast``. Predictions use nothing published after their run,
    nor the forecast's own load. Sites without past load have neither prediction nor
    baseline; a missing temperature counts as the site's mean.
    """
    spark = tables.spark
    store = keep_first(feature_history(tables, as_ofs, past=True), KEYS, ["as_of"])
    sums = sums_by_run(store.select("as_of", *KEYS, TARGET, "hour", "temp"), as_ofs).checkpoint()
    effects = shared_effects(sums)
    rows = [(run, *map(float, values)) for run, values in effects.items()]
    by_run = spark.createDataFrame(rows, "run bigint, " + ", ".join(f"effect_{c} double" for c in REGRESSION_INPUTS))
    mean = {c: F.when(F.col("n") > 0, F.col(c) / F.col("n")) for c in TERMS}
    # One row for each run.
    models = (sums.withColumn("run", F.unix_micros("as_of")).join(F.broadcast(by_run), "run")
              .select("site_id", "as_of", F.when(F.col("load_rows") > 0, F.col("load") / F.col("load_rows")).alias("baseline_coast"),
                      *[mean[c].alias(f"mean_{c}") for c in TERMS], *[f"effect_{c}" for c in REGRESSION_INPUTS]))
    forecast = feature_history(tables, as_ofs, past=False).select("as_of", *KEYS, "hour", "temp")
    forecast = regression_inputs(keep_first(forecast, ["as_of", *KEYS], [])).join(models, ["site_id", "as_of"], "left")
    log_load = sum((F.coalesce(F.col(c) - F.col(f"mean_{c}"), F.lit(0.0)) * F.col(f"effect_{c}") for c in REGRESSION_INPUTS),
                   F.col("mean_level"))
    predicted = F.coalesce(F.exp(log_load), F.col("baseline_coast"))
    return with_actual_coast(forecast.select("as_of", *KEYS, predicted.alias("predicted_coast"), "baseline_coast"), tables)
