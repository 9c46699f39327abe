"""Load a table of daily files although some of them can't be read.

A day counts only if all of its files can be read: half a day would pass for a whole
one in every mean and total. The others are reported with the reason.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridloom.session import subfolders

#: How Spark names the failure of a task on the content of one file.
UNREADABLE = re.compile(r"\[(?:FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER)[^\]]*\] ?([^\n]*?)\s*(?:SQLSTATE|\n|$)")


class NoReadableDay(Exception):
    """None of the days asked for can be read."""


@dataclass
class DailyRows:
    """The rows of all readable days, and why each other day failed."""

    rows: DataFrame
    failed: dict[dt.date, str] = field(default_factory=dict)

    def report(self) -> DataFrame:
        """``day, reason`` of each failed day."""
        return self.rows.sparkSession.createDataFrame(sorted(self.failed.items()), "day date, reason string")


def check_days(read: Callable[[Sequence[dt.date]], DataFrame], days: Sequence[dt.date]) -> dict[dt.date, str]:
    """Why days can't be read, for those that can't.

    One job reads all days in full and keeps nothing. Only where it fails on a file
    are the days halved and tried again, until the failing ones stand alone; so it
    takes one pass over the data, and a few over parts of it for each bad day. Any
    other error is raised."""
    failed, waiting = {}, [list(days)] if days else []
    while waiting:
        some = waiting.pop()
        try:
            read(some).write.format("noop").mode("overwrite").save()
        except (PySparkException, Py4JJavaError) as error:
            reason = UNREADABLE.search(str(error))
            if reason is None:
                raise
            if len(some) == 1:
                failed[some[0]] = reason[1]
            else:
                waiting += [some[:len(some) // 2], some[len(some) // 2:]]
    return failed


def load_daily(spark: SparkSession, path: str, schema: T.StructType, day: str, columns: Sequence[str]) -> DailyRows:
    """``columns`` of a Parquet table partitioned by the date column ``day``, of all
    days whose files can all be read.

    Raises :class:`NoReadableDay` if there is none. Files that change later are not
    checked again."""
    values = [name.partition("=")[2] for name in subfolders(spark, path) if name.startswith(f"{day}=")]
    days = [dt.date.fromisoformat(value) for value in values if re.fullmatch(r"\d{4}-\d\d-\d\d", value)]
    table = spark.read.schema(schema).parquet(path).select(day, *columns)

    def read(some: Sequence[dt.date]) -> DataFrame:
        return table.where(F.col(day).isin(list(some)))

    failed = check_days(read, days)
    good = [value for value in days if value not in failed]
    if not good:
        raise NoReadableDay(f"no readable day in {path}: " + "; ".join(f"{d}: {why}" for d, why in sorted(failed.items())))
    return DailyRows(read(good), failed)
