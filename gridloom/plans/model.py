"""Coast-load models over the feature tables.

Two consumers of the feature tables:

* the **sequence scorer** (:func:`predict_load`): conform both tables to the
  model's 22 features, scale the forecast with each site's past range, cut
  24-hour sliding sequences and score them with a caller-supplied model in an
  Arrow-batched Pandas UDF, then map scores back to megawatts;
* a **regression** (:func:`learn_coast_load`) trained with Spark MLlib on the
  past table and applied to every forecast hour.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.operators.dedup import one_per_key
from gridloom.operators.ordering import last_n
from gridloom.operators.scaling import (MODEL_FEATURES, TARGET, apply_min_max, conform,
                                        feature_vector, fit_min_max, invert_min_max)
from gridloom.operators.sequences import PredictFn, score_sequences, sliding_sequences
from gridloom.plans.features import Feeds, feature_table_forecast, feature_table_past
from gridloom.session import shared_dir

SITE = ["site_id"]
KEYS = ["site_id", "date"]
SEQUENCE_LENGTH = 24
LAST_STEP_RANGE = (-0.5, 1.5)  # of scaled inputs, where 0 to 1 was seen in training


def conformed_features(table: DataFrame) -> DataFrame:
    """``site_id, date, features, coast`` with the 22 model features in order."""
    return conform(table).select("site_id", "date",
                                 feature_vector(MODEL_FEATURES).alias("features"), TARGET)


def scaling_stats(past_table: DataFrame) -> DataFrame:
    """Per site and feature (the 22 model features plus the target), the
    fitted minimum and maximum over the past table."""
    return fit_min_max(conform(past_table), MODEL_FEATURES + [TARGET], SITE)


def scaled_forecast(forecast_table: DataFrame, stats: DataFrame) -> DataFrame:
    """``site_id, date, scaled``: forecast features scaled per site."""
    return apply_min_max(conformed_features(forecast_table), "features", stats,
                         MODEL_FEATURES, SITE).select("site_id", "date", "scaled")


def forecast_sequences(forecast_table: DataFrame, stats: DataFrame,
                       length: int = SEQUENCE_LENGTH,
                       past_table: DataFrame | None = None) -> DataFrame:
    """24-row sliding sequences of each site's scaled forecast rows, one row
    per ``(site_id, date)`` first.

    With ``past_table``, each site's last ``length - 1`` past rows lead its
    forecast, so that a sequence ends at every forecast hour.
    """
    scaled = one_per_key(scaled_forecast(forecast_table, stats), KEYS)
    if past_table is not None:
        latest = last_n(one_per_key(past_table, KEYS), length - 1, SITE, "date")
        scaled = scaled_forecast(latest, stats).unionByName(scaled)
    return sliding_sequences(scaled, "scaled", SITE, "date", length)


def predictions(sequences: DataFrame, stats: DataFrame,
                make_predict_fn: Callable[[], PredictFn]) -> DataFrame:
    """``site_id, date, predicted_coast``: each sequence scored, mapped back to
    megawatts and dated at its own last step."""
    scored = score_sequences(sequences, make_predict_fn, "seq",
                             (SEQUENCE_LENGTH, len(MODEL_FEATURES)))
    inverted = invert_min_max(scored, "score", stats, TARGET, SITE, "predicted_coast")
    return inverted.select("site_id", F.col("end_date").alias("date"), "predicted_coast")


def last_step_inputs(temp, hour, functions) -> list:
    """Inputs of the default model from a scaled temperature and hour of day.

    Both keep to the range seen in training or near it, whereas a date, price or
    wind beyond its past range would carry a linear model far off. ``functions``
    is NumPy or Spark's functions, for arrays or columns.
    """
    angle = hour * (2 * np.pi * 23 / 24)
    return [functions.sin(angle), functions.cos(angle), functions.sin(angle * 2),
            functions.cos(angle * 2), temp, temp * temp]


def fit_last_step_linear(past_table: DataFrame, stats: DataFrame) -> Callable[[], PredictFn]:
    """A linear sequence model learned with MLlib: the scaled target from the
    temperature and hour of a sequence's last step (:func:`last_step_inputs`).
    Missing values are read as mid-range, others limited to LAST_STEP_RANGE.
    Returns a picklable factory for :func:`score_sequences`."""
    low, high = LAST_STEP_RANGE
    at = [MODEL_FEATURES.index(name) for name in ("temp", "hour")]
    scaled = apply_min_max(conformed_features(past_table), "features", stats,
                           MODEL_FEATURES, SITE)
    temp, hour = [F.least(F.greatest(F.coalesce(F.col("scaled").getItem(i), F.lit(0.5)),
                                     F.lit(low)), F.lit(high)) for i in at]
    inputs = [x.alias(f"x{i}") for i, x in enumerate(last_step_inputs(temp, hour, F))]
    rows = invert_target_scale(scaled, stats).select(*inputs, "y").where(F.col("y").isNotNull())
    model = fit_linear(rows, [f"x{i}" for i in range(len(inputs))], "y", intercept=True)
    weights, bias = model.coefficients.toArray(), float(model.intercept)

    def make_predict_fn() -> PredictFn:
        def predict(x: np.ndarray) -> np.ndarray:
            last = x[:, -1, :][:, at]
            last = np.clip(np.where(np.isnan(last), 0.5, last), low, high)
            return np.column_stack(last_step_inputs(last[:, 0], last[:, 1], np)) @ weights + bias
        return predict
    return make_predict_fn


def fit_linear(rows: DataFrame, inputs: list[str], target: str, intercept: bool):
    """Least squares with a slight ridge, solved from one pass over the rows."""
    vectors = VectorAssembler(inputCols=inputs, outputCol="x").transform(rows)
    return LinearRegression(featuresCol="x", labelCol=target, regParam=1e-6, solver="normal",
                            fitIntercept=intercept).fit(vectors)


def invert_target_scale(scaled: DataFrame, stats: DataFrame) -> DataFrame:
    """Add ``y``: the target scaled with its site's range (0 for a zero range)."""
    s = (stats.where(F.col("feature") == F.lit(TARGET))
              .select("site_id", F.col("min").alias("_lo"), F.col("max").alias("_hi")))
    y = F.when(F.col("_hi") == F.col("_lo"), F.lit(0.0)).otherwise(
        (F.col(TARGET) - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
    return scaled.join(s, "site_id", "left").withColumn("y", y).drop("_lo", "_hi")


def predict_load(feeds: Feeds, make_predict_fn: Callable[[], PredictFn] | None = None
                 ) -> DataFrame:
    """Predicted coast load per site and forecast hour.

    Without a model, a last-step linear model is learned from the past table
    (:func:`fit_last_step_linear`). A site's first hours have no prediction
    only where it has fewer than 23 past rows to lead them.
    """
    shared_dir(feeds.sites.sparkSession)
    past = feature_table_past(feeds).checkpoint()
    stats = scaling_stats(past)
    if make_predict_fn is None:
        make_predict_fn = fit_last_step_linear(past, stats)
    sequences = forecast_sequences(feature_table_forecast(feeds), stats, past_table=past)
    return predictions(sequences, stats, make_predict_fn)


def predict_from_stores(past: DataFrame, forecast: DataFrame, make_predict_fn: Callable[[], PredictFn]) -> DataFrame:
    """Predicted coast load of each forecast row, scaled with each site's range over
    its whole ``past`` store, whose last rows lead the forecast.

    One row per ``(site_id, date)`` of ``forecast``; null where fewer than 24 rows end
    there or the model gives no number. Both tables are read several times, so pass
    stored ones."""
    stats = scaling_stats(past)
    scored = predictions(forecast_sequences(forecast, stats, past_table=past), stats, make_predict_fn)
    return forecast.select(*KEYS).distinct().join(scored, KEYS, "left")


# ---------------------------------------------------------------------------
# Regression over all hours
# ---------------------------------------------------------------------------

# Load follows the time of day and the station temperature; the regression
# works on log load, so effects are relative to each site's level.
REFERENCE_TEMP = 60.0
REGRESSION_INPUTS = ["h_sin1", "h_cos1", "h_sin2", "h_cos2", "temp_c", "temp_sq"]


def regression_inputs(table: DataFrame) -> DataFrame:
    """Add the REGRESSION_INPUTS of each row, from its hour of day and temperature."""
    hour = F.col("hour").cast("double")
    angle = F.lit(2 * np.pi) * hour / F.lit(24.0)
    temp = F.col("temp").cast("double") - F.lit(REFERENCE_TEMP)
    return table.withColumns({
        "h_sin1": F.sin(angle), "h_cos1": F.cos(angle),
        "h_sin2": F.sin(angle * 2), "h_cos2": F.cos(angle * 2),
        "temp_c": temp, "temp_sq": temp * temp / F.lit(100.0),
    })


def _from_site_means(rows: DataFrame, means: DataFrame) -> DataFrame:
    """The regression inputs as differences from their site's past means; a
    missing value counts as the mean."""
    return rows.join(means, "site_id", "left").withColumns({
        c: F.coalesce(F.col(c) - F.col(f"mean_{c}"), F.lit(0.0)) for c in REGRESSION_INPUTS})


def learn_coast_load(feeds: Feeds) -> DataFrame:
    """Train on the past table and predict coast load for every forecast
    ``(site_id, date)``, never reading the forecast's coast or system load.

    Log load is a site's mean plus effects that all sites share: two harmonics
    of the hour of day and a quadratic in station temperature. The effects are
    fitted on differences from the site means, which stay a Spark table however
    many sites there are. A site without past load gets the mean over all rows.
    """
    shared_dir(feeds.sites.sparkSession)
    past = (regression_inputs(feature_table_past(feeds)).where(F.col(TARGET) > 0)
            .select("site_id", F.log(TARGET).alias("level"), *REGRESSION_INPUTS).checkpoint())
    means = past.groupBy("site_id").agg(*[F.avg(c).alias(f"mean_{c}")
                                          for c in ["level", *REGRESSION_INPUTS]])
    train = _from_site_means(past, means).withColumn("level", F.col("level") - F.col("mean_level"))
    effects = fit_linear(train, REGRESSION_INPUTS, "level", intercept=False).coefficients
    overall = past.agg(F.avg("level")).first()[0]
    forecast = one_per_key(feature_table_forecast(feeds).drop("coast", "system_total"), KEYS)
    log_load = sum((F.col(c) * float(w) for c, w in zip(REGRESSION_INPUTS, effects)),
                   F.coalesce("mean_level", F.lit(overall)))
    return (_from_site_means(regression_inputs(forecast), means)
            .select("site_id", "date", F.exp(log_load).alias("predicted_coast")))
