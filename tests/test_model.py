"""Scaling, sequences, scoring and the coast-load regression."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridloom import jobs
from gridloom.operators.scaling import apply_min_max, conform, fit_min_max, invert_min_max
from gridloom.operators.sequences import (mean_of_first_feature, score_sequences,
                                          sliding_sequences)

UTC = dt.timezone.utc


def h(n: int) -> dt.datetime:
    return dt.datetime(2024, 11, 12, tzinfo=UTC) + dt.timedelta(hours=n)


def test_min_max_fit_apply_invert(spark):
    fit = spark.createDataFrame([("s", 10.0, 5.0), ("s", 30.0, 5.0), ("s", None, None)],
                                "site_id string, x double, y double")
    stats = fit_min_max(fit, ["x", "y"], ["site_id"])
    rows = spark.createDataFrame([("s", [20.0, 5.0]), ("s", [40.0, None]), ("u", [1.0, 1.0])],
                                 "site_id string, v array<double>")
    scaled = {tuple(r.v): r.scaled for r in
              apply_min_max(rows, "v", stats, ["x", "y"], ["site_id"]).collect()}
    assert scaled[(20.0, 5.0)] == [0.5, 0.0]
    assert scaled[(40.0, None)] == [1.5, None]
    assert scaled[(1.0, 1.0)] == [None, None]
    back = invert_min_max(spark.createDataFrame([("s", 0.5), ("s", 1.5)], "site_id string, z double"),
                          "z", stats, "x", ["site_id"], "x_back")
    assert sorted(r.x_back for r in back.collect()) == [20.0, 40.0]


def test_sliding_sequences_count_rows_and_date_at_last_step(spark):
    rows = [("a", h(i), [float(i), 1.0]) for i in range(30)]
    rows += [("b", h(i), [float(i), 1.0]) for i in range(23)]
    df = spark.createDataFrame(rows, "site_id string, date timestamp, v array<double>")
    seqs = sliding_sequences(df, "v", ["site_id"], "date", 24)
    got = seqs.orderBy("end_date").collect()
    assert len(got) == 7 and all(r.site_id == "a" for r in got)
    assert got[0].end_date == h(23).replace(tzinfo=None)
    assert [step[0] for step in got[0].seq] == [float(i) for i in range(24)]


def test_score_sequences_with_linear_model_and_nulls(spark):
    seq_ok = [[float(i), 0.0] for i in range(24)]
    seq_null = [[None if i == 3 else 1.0, 0.0] for i in range(24)]
    df = spark.createDataFrame([("a", seq_ok), ("b", seq_null)],
                               "site_id string, seq array<array<double>>")
    out = {r.site_id: r.score for r in
           score_sequences(df, mean_of_first_feature, "seq", (24, 2)).collect()}
    assert out["a"] == pytest.approx(np.mean(range(24)))
    assert out["b"] is None


def test_conform_raises_on_missing_feature(spark):
    df = spark.createDataFrame([(1.0,)], "temp double")
    with pytest.raises(ValueError, match="lacks required columns"):
        conform(df)


def errors(spark, folder, predicted):
    """Forecast hours, hours predicted, and the mean relative errors of the
    prediction and of each site's past mean."""
    actual = (jobs.forecast_feature_table(spark, folder)
              .select("site_id", "date", "coast").dropDuplicates(["site_id", "date"]))
    means = (jobs.past_feature_table(spark, folder)
             .groupBy("site_id").agg(F.avg("coast").alias("site_mean")))

    def error(column):
        return F.avg(F.abs(F.col(column) - F.col("coast")) / F.col("coast"))

    return (actual.join(predicted, ["site_id", "date"], "left").join(means, "site_id", "left")
            .agg(F.count(F.lit(1)).alias("hours"), F.count("predicted_coast").alias("predicted"),
                 error("predicted_coast").alias("model"), error("site_mean").alias("mean")).first())


def test_learned_coast_load_beats_site_mean(spark, medium):
    err = errors(spark, medium, jobs.learn_coast_load(spark, medium))
    assert err.predicted == err.hours > 0
    assert err.model <= 0.08 and err.model < err.mean


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_predict_load_covers_every_forecast_hour_and_beats_site_mean(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    predicted = jobs.predict_load(spark, folder)
    err = errors(spark, folder, predicted)
    assert predicted.count() == err.predicted == err.hours > 0
    assert err.model < err.mean
