"""Data-quality profiles for run logs: time coverage, missing values, counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.operators.series import union_by_name


def time_range(frames: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Earliest and latest time and the row count of each named table.

    ``frames`` maps a name to ``(df, time column)``. One row per name with
    ``name, first_date, last_date, rows``; the dates ignore null times and are
    null for an empty table.
    """
    parts = [
        df.agg(F.min(t).alias("first_date"), F.max(t).alias("last_date"),
               F.count(F.lit(1)).alias("rows"))
          .select(F.lit(name).alias("name"), "first_date", "last_date", "rows")
        for name, (df, t) in frames.items()
    ]
    return union_by_name(parts)


def null_counts(df: DataFrame, nan_columns: Sequence[str] = ()) -> DataFrame:
    """Missing values per column: one row per column with ``column_name,
    missing, rows``. Columns in ``nan_columns`` count NaN as missing too.

    One aggregate pass over the table, then a narrow unpivot.
    """
    aggs = []
    for c in df.columns:
        missing = F.col(c).isNull()
        if c in nan_columns:
            missing = missing | F.isnan(F.col(c))
        aggs.append(F.count_if(missing).alias(c))
    aggs.append(F.count(F.lit(1)).alias("__rows"))
    wide = df.agg(*aggs)
    return wide.unpivot("__rows", df.columns, "column_name", "missing").select(
        "column_name", F.col("missing").cast("bigint").alias("missing"),
        F.col("__rows").cast("bigint").alias("rows"))


def row_counts(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows (repeats included) and distinct non-null series values per table.

    ``tables`` maps a name to ``(df, series column)``.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows"),
               F.count_distinct(F.col(series)).alias("series"))
          .select(F.lit(name).alias("table_name"),
                  F.col("rows").cast("bigint").alias("rows"),
                  F.col("series").cast("bigint").alias("series"))
        for name, (df, series) in tables.items()
    ]
    return union_by_name(parts)
