"""CSV exchange copies of stored tables.

Timestamps are written with their offset on a fixed clock
(``yyyy-MM-dd HH:mm:ssXXX``), a null as an empty field and an empty text as
``""``. Text comes back unchanged, outer blanks, quotes and line breaks included.

The one header line lies in ``header.csv``, beside the part files that tasks write
side by side: ``cat header.csv part-*.csv`` gives the table as a single CSV file.
Reading uses the declared schema, never inference, and a path that does not exist
reads as an empty table of that schema (no history yet).
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridloom.functions.time import FEATURE_CLOCK
from gridloom.session import path_exists, write_file

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ssXXX"
# Quotes are doubled, so that a backslash is an ordinary character.
TEXT_OPTIONS = {"header": False, "quote": '"', "escape": '"',
                "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv_table(df: DataFrame, path: str, tz: str = FEATURE_CLOCK) -> None:
    """Overwrite ``path`` with ``df`` as CSV: a header line and part files."""
    (df.write.mode("overwrite")
       .options(**TEXT_OPTIONS)
       .option("timeZone", tz)
       .option("timestampFormat", TIMESTAMP_FORMAT)
       .option("nullValue", "")
       .option("emptyValue", '""')
       .csv(path))
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(df.columns)
    write_file(df.sparkSession, f"{path}/header.csv", header.getvalue().encode())


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType,
                   tz: str = FEATURE_CLOCK) -> DataFrame:
    """Read CSV files written by :func:`write_csv_table` with ``schema``."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema)
            .options(**TEXT_OPTIONS)
            .option("pathGlobFilter", "part-*")
            .option("multiLine", True)
            .option("emptyValue", "")
            # Stands for an unquoted empty field; any text but "" keeps the two apart.
            .option("nullValue", "\0")
            .option("mode", "FAILFAST")
            .option("timeZone", tz)
            .option("timestampFormat", TIMESTAMP_FORMAT)
            .csv(path))
