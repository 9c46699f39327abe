"""Cutting series into stretches of days, so that tasks share a long series.

Work on one stretch sees only its own rows. What it needs from earlier ones comes
from a second table with one small row per stretch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

DAYS = 30


def with_stretches(df: DataFrame, keys: Sequence[str], t: str, days: int = DAYS) -> DataFrame:
    """Add ``_stretch``: the row's series and the number of its run of ``days`` days.

    Numbers rise with ``t``; rows without a time form the lowest stretch.
    """
    number = F.coalesce(F.floor(F.unix_date(F.col(t).cast("date")) / days), F.lit(-2**63))
    return df.withColumn("_stretch", F.struct(*keys, number.alias("_number")))


def stretches_before(keys: Sequence[str], forward: bool = True) -> WindowSpec:
    """All stretches of the same series before the current one, or after it."""
    number = F.col("_stretch")["_number"]
    return (Window.partitionBy(*[F.col("_stretch")[k] for k in keys])
            .orderBy(number.asc() if forward else number.desc())
            .rowsBetween(Window.unboundedPreceding, -1))
