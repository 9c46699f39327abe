"""Typed scans of the landed feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.schemas import TABLES


class Tables:
    """The landed feeds below one folder, each ``<folder>/<name>.parquet``.

    Every read passes the declared schema, so Spark neither infers types nor
    samples files, and Catalyst prunes columns and pushes filters into the scan.
    """

    def __init__(self, spark: SparkSession, folder: str, skip_corrupt_files: bool = False):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.skip_corrupt_files = skip_corrupt_files

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Typed scan of one table. With ``skip_corrupt_files`` a landed file
        that cannot be read is skipped instead of failing the job."""
        reader = self.spark.read.schema(TABLES[name])
        if self.skip_corrupt_files:
            reader = reader.option("ignoreCorruptFiles", "true")
        return reader.parquet(self.path(name))

    def of_sites(self, rows: DataFrame, key: str, site_key: str | None = None,
                 parsed: str | None = None) -> DataFrame:
        """The ``rows`` of a feed whose series ``key`` some site names in ``site_key``,
        or in the column of the same name. Other series have no part in results by site.

        ``parsed`` names a column that is costly to parse. It is made to depend on the
        join, as Spark would otherwise parse it in every row to filter before joining;
        so apply plain filters on that column to ``rows``."""
        used = self.sites().groupBy(F.col(site_key or key).alias(key)).agg(F.count(F.lit(1)).alias("_sites"))
        found = rows.join(used, key)
        if parsed:
            found = found.withColumn(parsed, F.when(F.col("_sites") > 0, F.col(parsed)))
        return found.drop("_sites")

    def rt_prices(self) -> DataFrame:
        return self.read("rt_prices")

    def da_prices(self) -> DataFrame:
        return self.read("da_prices")

    def load_forecast(self) -> DataFrame:
        return self.read("load_forecast")

    def renew_actuals(self) -> DataFrame:
        return self.read("renew_actuals")

    def renew_forecast(self) -> DataFrame:
        return self.read("renew_forecast")

    def weather_docs(self) -> DataFrame:
        return self.read("weather_docs")

    def equity_bars(self) -> DataFrame:
        return self.read("equity_bars")

    def sites(self) -> DataFrame:
        return self.read("sites")
