"""Calendar features of an hourly instant."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridloom.functions.time import FEATURE_CLOCK, to_wall_clock

CALENDAR_COLUMNS = ["year", "month", "day", "dayofweek", "hour", "is_weekend", "hour_sin"]


def calendar_columns(ts, tz: str = FEATURE_CLOCK) -> dict[str, Column]:
    """Calendar columns of an instant seen on the wall clock of ``tz``.

    ``dayofweek`` runs Monday 0 to Sunday 6 (Spark's ``weekday``, not its
    ``dayofweek`` where Sunday is 1); ``is_weekend`` is 1 for Saturday and
    Sunday; ``hour_sin`` is sin(2*pi*hour/24). The default clock is fixed
    UTC-05:00 with no daylight saving.
    """
    wall = to_wall_clock(ts, tz)
    hour = F.hour(wall)
    dow = F.weekday(wall)
    return {
        "year": F.year(wall).cast("int"),
        "month": F.month(wall).cast("int"),
        "day": F.dayofmonth(wall).cast("int"),
        "dayofweek": dow.cast("int"),
        "hour": hour.cast("int"),
        "is_weekend": (dow >= 5).cast("int"),
        "hour_sin": F.sin(F.lit(2 * math.pi) * hour / F.lit(24.0)),
    }


def with_calendar(df, t: str = "date", tz: str = FEATURE_CLOCK):
    """Append the calendar columns of ``t`` to ``df``."""
    return df.withColumns(calendar_columns(F.col(t), tz))
