"""Model inputs: conforming feature tables, per-series min-max scaling.

Scaling statistics are one aggregate per series (a handful of numbers per
feature), joined back by series key. Their size grows with the number of
series only, so Spark broadcasts them while they are small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The model's 22 training features, in training order.
MODEL_FEATURES = ["temp", "dew", "humidity", "precip", "snow", "windspeed",
                  "sealevelpressure", "cloudcover", "visibility", "solarradiation",
                  "solarenergy", "lmp", "actual_wind_mw", "actual_solar_mw", "year",
                  "month", "day", "dayofweek", "hour", "is_weekend", "is_hurricane",
                  "hour_sin"]
# Feature-table names that the model knows under another name.
TRAINING_RENAMES = {"pressure": "sealevelpressure",
                    "wind_forecast_mw": "actual_wind_mw",
                    "solar_forecast_mw": "actual_solar_mw"}
# Features the tables do not carry, with the value the model was trained on.
TRAINING_DEFAULTS = {"is_hurricane": 0}
TARGET = "coast"


def conform(df: DataFrame, features: Sequence[str] = MODEL_FEATURES,
            renames: Mapping[str, str] = TRAINING_RENAMES,
            defaults: Mapping[str, object] = TRAINING_DEFAULTS) -> DataFrame:
    """Rename columns to their training names and add defaulted features.

    Raises ``ValueError`` naming every required feature that is still absent:
    a missing feature is an error, never a column of nulls.
    """
    df = df.withColumnsRenamed({k: v for k, v in renames.items() if k in df.columns})
    missing_defaults = {k: F.lit(v) for k, v in defaults.items() if k not in df.columns}
    if missing_defaults:
        df = df.withColumns(missing_defaults)
    absent = [f for f in features if f not in df.columns]
    if absent:
        raise ValueError(f"feature table lacks required columns: {absent}")
    return df


def feature_vector(features: Sequence[str] = MODEL_FEATURES) -> Column:
    """The features as one ``array<double>`` in order; nulls kept."""
    return F.array(*[F.col(f).cast("double") for f in features])


def fit_min_max(df: DataFrame, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Per series and column, the minimum and maximum over non-null values.

    Returns the long table ``(*keys, feature, min, max)``, null where a column
    has no value. One grouped aggregate (partial before the shuffle), then a
    narrow unpivot.
    """
    wide = df.groupBy(*keys).agg(*[
        F.struct(F.min(F.col(c).cast("double")).alias("min"),
                 F.max(F.col(c).cast("double")).alias("max")).alias(c)
        for c in columns])
    return (wide.unpivot(list(keys), list(columns), "feature", "stat")
                .select(*keys, "feature", F.col("stat.min").alias("min"),
                        F.col("stat.max").alias("max")))


def _stats_map(stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    return stats.groupBy(*keys).agg(F.map_from_entries(F.collect_list(
        F.struct("feature", F.struct("min", "max")))).alias("_stats"))


def _scale(x: Column, lo: Column, hi: Column) -> Column:
    missing = x.isNull() | lo.isNull() | hi.isNull()
    return (F.when(missing, F.lit(None).cast("double"))
             .when(hi == lo, F.lit(0.0))
             .otherwise((x - lo) / (hi - lo)))


def apply_min_max(df: DataFrame, vector: str, stats: DataFrame, features: Sequence[str],
                  keys: Sequence[str], out: str = "scaled") -> DataFrame:
    """Scale each element of ``vector`` by its series' fitted range:
    (x - min) / (max - min), without clipping; a zero range gives 0; a null
    value or missing statistics give null."""
    joined = df.join(_stats_map(stats, keys), list(keys), "left")
    elements = []
    for i, f in enumerate(features):
        s = F.col("_stats").getItem(f)
        elements.append(_scale(F.col(vector).getItem(i), s.getField("min"), s.getField("max")))
    return joined.withColumn(out, F.array(*elements)).drop("_stats")


def invert_min_max(df: DataFrame, value: str, stats: DataFrame, target: str,
                   keys: Sequence[str], out: str) -> DataFrame:
    """Map a scaled value back with its series' fitted range of ``target``:
    value * (max - min) + min. Inverts :func:`apply_min_max`."""
    s = (stats.where(F.col("feature") == F.lit(target))
              .select(*keys, F.col("min").alias("_min"), F.col("max").alias("_max")))
    return (df.join(s, list(keys), "left")
              .withColumn(out, F.col(value) * (F.col("_max") - F.col("_min")) + F.col("_min"))
              .drop("_min", "_max"))
