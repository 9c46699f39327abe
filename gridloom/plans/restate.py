"""Bring a store's rows up to date and log every value that changes.

The past store keeps each hour as it was first seen, with partial means and
forecast weather. A restatement replaces its rows by later ones of the same keys
and records what that changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridloom.operators.dedup import one_per_key
from gridloom.plans.stores import (KEYS, PARTITION, finish_merges, put_days, read_store, stage_days)
from gridloom.schemas import WEATHER_MEASURES
from gridloom.session import path_exists

LOGGED = ["coast", "system_total", "lmp", "actual_wind_mw", "actual_solar_mw", *WEATHER_MEASURES]
TOLERANCE = 1e-9


def differ(old: Column, new: Column, tolerance: float = TOLERANCE) -> Column:
    """Whether two numbers differ by more than ``tolerance`` times the larger one.
    Nulls are equal to each other and differ from any number."""
    apart = F.abs(old - new) > tolerance * F.greatest(F.abs(old), F.abs(new))
    return F.coalesce(apart, old.isNull() != new.isNull())


def change_log(old: DataFrame, new: DataFrame, keys: Sequence[str] = KEYS,
               columns: Sequence[str] = LOGGED) -> DataFrame:
    """One row for each value that differs between two versions of a table:
    ``keys``, ``column_name``, ``stored_value`` and ``restated_value``.

    Both versions are unique by ``keys``; keys that only one of them has are no
    change of a value and give no row."""
    both = old.select(*keys, F.struct(*columns).alias("old")).join(new.select(*keys, F.struct(*columns).alias("new")), list(keys))
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").cast("double").alias("stored_value"),
                               F.col(f"new.{c}").cast("double").alias("restated_value")) for c in columns])
    changed = F.filter(pairs, lambda x: differ(x["stored_value"], x["restated_value"]))
    return both.select(*keys, F.inline(changed))


def restate_store(spark: SparkSession, store_path: str, latest: DataFrame, log_path: str, label: str,
                  keys: Sequence[str] = KEYS, t: str = "date", columns: Sequence[str] = LOGGED) -> DataFrame:
    """Replace stored rows by the rows of ``latest`` with the same keys, whole and
    nulls included, and return the log of changed values.

    No key appears or vanishes. Only days with a changed row are rewritten. The log
    is written below ``log_path`` under ``label``, a name for this restatement,
    before the store changes. A restatement that was stopped can be run again under
    its label: it keeps a log that was complete and finishes the store.
    """
    finish_merges(spark, store_path)
    latest = one_per_key(latest, keys)
    stored = read_store(spark, store_path, latest.schema)
    log, own_log = change_log(stored, latest, keys, columns), f"{log_path}/{label}"
    if not path_exists(spark, f"{own_log}/_SUCCESS"):
        log.write.mode("overwrite").parquet(own_log)
    row = F.struct(*[c for c in latest.columns if c not in keys])
    later = latest.select(*keys, row.alias("_later"))
    joined = stored.select(*keys, row.alias("_row"), F.to_date(t).alias(PARTITION)).join(later, list(keys), "left")
    changes = F.col("_later").isNotNull() & ~F.col("_later").eqNullSafe(F.col("_row"))
    days = [r[0] for r in joined.where(changes).select(PARTITION).distinct().collect()]
    if days:
        whole = joined.where(F.col(PARTITION).isin(days)).select(*keys, F.coalesce("_later", "_row").alias("_row"))
        whole = whole.select(*[F.col(c) if c in keys else F.col(f"_row.{c}") for c in latest.columns])
        put_days(spark, store_path, stage_days(whole, days, store_path, t))
    return spark.read.schema(log.schema).parquet(own_log)
