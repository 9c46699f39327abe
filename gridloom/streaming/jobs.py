"""Continuous versions of the feed pipelines and store merges.

Each stream reads files as they land, keeps its progress in a checkpoint
folder and writes to a keyed Parquet store, so it can stop and restart at any
micro-batch without losing or doubling rows:

* stateful aggregation with Spark's checkpointed state (hourly prices), sunk
  by adding the changed groups' full aggregates, which a replayed batch repeats
  harmlessly;
* keyed "newest publication wins" upserts (load vintages, renewables);
* append-only file sinks with exactly-once commit logs (weather hours);
* one store merge per micro-batch (past store, forecast store) and one store
  refresh per trigger (feature refresh).

No watermark is set where late rows must still count: their state is bounded
by the number of keys, series times hours, which grows as hours pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridloom.functions.time import floor_hour
from gridloom.operators.dedup import keep_last, one_per_key
from gridloom.operators.series import hourly_mean
from gridloom.plans.stores import (backfill_stores, merge_append, merge_replace, read_audit,
                                   read_store, refresh_stores, store_paths, upsert_latest)
from gridloom.schemas import LOAD_FORECAST, RENEW_ACTUALS, RT_PRICES, WEATHER_DOCS
from gridloom.sources.feeds import nan_as_null
from gridloom.sources.prices import realtime_market_rows, valid_realtime, with_interval_start
from gridloom.sources.tables import Tables
from gridloom.sources.weather import flatten_hours, invalid_payloads
from gridloom.streaming.sources import landed_stream, run_available

PRICE_KEYS = ["location", "hour"]


def _foreach(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
             mode: str = "append") -> StreamingQuery:
    writer = (stream.writeStream.outputMode(mode)
              .option("checkpointLocation", checkpoint).foreachBatch(fn))
    return run_available(writer)


# ---------------------------------------------------------------------------
# Hourly real-time prices
# ---------------------------------------------------------------------------

def hourly_price_stream(spark: SparkSession, source: str, store: str, checkpoint: str,
                        files_per_batch: int | None = 1) -> StreamingQuery:
    """Keep hourly real-time price sums and counts per location current.

    The aggregation state lives in the checkpoint; each micro-batch adds the
    updated groups' full aggregates to ``store``, of which readers take the newest
    (see :func:`read_hourly_prices`). So late rows and corrections of any age are
    folded in, no stored hour is ever written again, and a replayed batch changes
    nothing. Rows whose time does not parse are counted by file in the same state.
    As no file spans two batches, each batch finds its own count there and writes
    it (see :func:`read_parse_counts`), and a replayed batch writes the same count
    again.
    """
    parsed = with_interval_start(landed_stream(spark, source, RT_PRICES, files_per_batch))
    bad = F.col("interval_start").isNull()
    sums = (realtime_market_rows(parsed)
            .groupBy(F.when(~bad, F.col("location")).alias("location"),
                     floor_hour("interval_start").alias("hour"),
                     F.when(bad, F.input_file_name()).alias("bad_file"))
            .agg(F.sum("spp").alias("spp_sum"), F.count("spp").alias("spp_count"),
                 F.count(F.lit(1)).alias("n_rows")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        path = f"{store}/batch_id={batch_id}"
        batch.write.mode("append").parquet(path)
        by_file = (spark.read.schema(batch.schema).parquet(path).where("bad_file is not null")
                   .groupBy("bad_file").agg(F.max("n_rows").alias("n_rows")))
        (by_file.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("unparseable"))
         .write.mode("overwrite").parquet(f"{store}_parse_counts/batch_id={batch_id}"))

    return _foreach(sums, merge, checkpoint, mode="update")


def read_parse_counts(spark: SparkSession, store: str) -> DataFrame:
    """``batch_id, unparseable``: rows of each micro-batch without a valid time."""
    return (spark.read.schema("unparseable bigint, batch_id bigint")
            .parquet(f"{store}_parse_counts").select("batch_id", "unparseable"))


def read_hourly_prices(spark: SparkSession, store: str) -> DataFrame:
    """``location, hour, spp_mean, n_rows`` from the hourly price store: of each hour
    what the last batch that changed it wrote."""
    updates = (spark.read.schema("location string, hour timestamp, bad_file string, spp_sum double, "
                                 "spp_count bigint, n_rows bigint, batch_id bigint")
               .parquet(store).where("bad_file is null").drop("bad_file"))
    mean = F.when(F.col("spp_count") > 0, F.col("spp_sum") / F.col("spp_count"))
    return keep_last(updates, PRICE_KEYS, ["batch_id"]).select("location", "hour", mean.alias("spp_mean"), "n_rows")


# ---------------------------------------------------------------------------
# Newest publication per key
# ---------------------------------------------------------------------------

def latest_publication_stream(spark: SparkSession, source: str, store: str, checkpoint: str,
                              schema, columns: list[str], keys: list[str],
                              files_per_batch: int | None = 1) -> StreamingQuery:
    """Upsert the newest publication of every key as vintages land, in any
    order: a late older vintage never replaces a newer one, copies collapse."""
    published = "publish_time_utc"
    t = keys[-1]

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = keep_last(nan_as_null(batch.select(*columns)), keys, [published])
        upsert_latest(spark, store, rows, keys, [published], t)

    return _foreach(landed_stream(spark, source, schema, files_per_batch), merge, checkpoint)


def load_vintage_stream(spark: SparkSession, source: str, store: str, checkpoint: str,
                        files_per_batch: int | None = 1) -> StreamingQuery:
    """Newest load forecast per area and interval."""
    return latest_publication_stream(
        spark, source, store, checkpoint, LOAD_FORECAST,
        ["area", "interval_start_utc", "publish_time_utc", "coast", "system_total"],
        ["area", "interval_start_utc"], files_per_batch)


def renewables_actual_stream(spark: SparkSession, source: str, store: str, checkpoint: str,
                             files_per_batch: int | None = 1) -> StreamingQuery:
    """Newest wind and solar actual per region and interval."""
    return latest_publication_stream(
        spark, source, store, checkpoint, RENEW_ACTUALS,
        ["region", "interval_start_utc", "publish_time_utc", "actual_wind_mw",
         "actual_solar_mw"],
        ["region", "interval_start_utc"], files_per_batch)


# ---------------------------------------------------------------------------
# Weather documents
# ---------------------------------------------------------------------------

def weather_flatten_stream(spark: SparkSession, source: str, out: str, quarantine: str,
                           checkpoint: str, files_per_batch: int | None = 1) -> list[StreamingQuery]:
    """Flatten weather payloads into hourly rows as documents land.

    Two append-only file sinks with their own commit logs: hour rows, and the
    ``doc_id`` and reason of every malformed or error payload. Each document
    is written exactly once, across restarts too.
    """
    docs = landed_stream(spark, source, WEATHER_DOCS, files_per_batch)
    hours = flatten_hours(docs).select("doc_id", "station", "day_text", "hour_text", "date",
                                       "temp")
    bad = invalid_payloads(docs)
    return [
        run_available(hours.writeStream.format("parquet").option("path", out)
                      .option("checkpointLocation", f"{checkpoint}/hours")),
        run_available(bad.writeStream.format("parquet").option("path", quarantine)
                      .option("checkpointLocation", f"{checkpoint}/quarantine")),
    ]


# ---------------------------------------------------------------------------
# Store merges per micro-batch
# ---------------------------------------------------------------------------

def past_price_store_stream(spark: SparkSession, source: str, store: str, audit: str,
                            checkpoint: str, files_per_batch: int | None = 1) -> StreamingQuery:
    """Extend a past price store keyed ``(location, hour)`` once per
    micro-batch: the batch's own hourly means are merged with stored rows
    winning, and one audit row per batch is written (replacing its own row
    if the batch is replayed)."""
    rows = valid_realtime(with_interval_start(landed_stream(spark, source, RT_PRICES,
                                                            files_per_batch)))

    def merge(batch: DataFrame, batch_id: int) -> None:
        hourly = (hourly_mean(batch, ["spp"], ["location"], "interval_start", hour="hour")
                  .withColumnRenamed("spp", "spp_mean"))
        fields = merge_append(spark, store, hourly, f"{store}_staging/{batch_id}",
                              PRICE_KEYS, "hour")
        row = spark.createDataFrame(
            [(batch_id, fields["action"], fields["batch_rows"], fields["new_rows"],
              fields["total_rows"], fields["first_date"], fields["last_date"])],
            "batch_id bigint, action string, batch_rows bigint, new_rows bigint, "
            "total_rows bigint, first_date timestamp, last_date timestamp")
        row.coalesce(1).write.mode("overwrite").parquet(f"{audit}/batch={batch_id}")

    return _foreach(rows, merge, checkpoint)


def vintage_replace_batch(rows: DataFrame, series: list[str], t: str, published: str
                          ) -> DataFrame:
    """Collapse several vintages of one micro-batch into the rows that
    applying them one by one, in publication order, by replace-from-batch
    would leave: a vintage keeps its rows before the first interval of every
    later vintage of its series.

    The suffix minimum runs over one small row per vintage.
    """
    rows = one_per_key(rows, [*series, t, published])
    firsts = rows.groupBy(*series, published).agg(F.min(t).alias("_first"))
    later = (Window.partitionBy(*series).orderBy(F.col(published).desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    cut = firsts.withColumn("_cut", F.min("_first").over(later)).drop("_first")
    return (rows.join(cut, [*series, published])
                .where(F.col("_cut").isNull() | (F.col(t) < F.col("_cut")))
                .drop("_cut"))


def forecast_replace_stream(spark: SparkSession, source: str, store: str, checkpoint: str,
                            files_per_batch: int | None = 1) -> StreamingQuery:
    """Replace each area's stored load forecast from the first interval of
    every newly landed vintage on (files land in publication order)."""
    series, t, published = ["area"], "interval_start_utc", "publish_time_utc"

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = nan_as_null(batch.select("area", t, published, "coast"))
        combined = vintage_replace_batch(rows, series, t, published)
        merge_replace(spark, store, combined, f"{store}_staging/{batch_id}",
                      [*series, t], series, t)

    return _foreach(landed_stream(spark, source, LOAD_FORECAST, files_per_batch), merge,
                    checkpoint)


# ---------------------------------------------------------------------------
# Store refresh per trigger
# ---------------------------------------------------------------------------

def refresh_trigger_stream(spark: SparkSession, tables: Tables, ticks: str, root: str,
                           checkpoint: str) -> StreamingQuery:
    """Run the store refresh once per ``as_of`` tick landing in ``ticks``
    (JSON lines with an ``as_of`` timestamp), in time order, each over the
    stores the previous one left. A restart resumes at the next tick. A merge
    that has its audit row is done: a replayed tick does not repeat it.

    Ticks that wait together share one pass over the feeds, so catching up costs
    little more reading than a single refresh."""
    audit = store_paths(root)["audit"]

    def run(batch: DataFrame, batch_id: int) -> None:
        micros = {r[0] for r in batch.select(F.unix_micros("as_of")).collect()}
        merged = read_audit(spark, audit).select(F.unix_micros("as_of").alias("us"), "store").where(F.col("us").isin(list(micros)))
        done = {(r.us, r.store) for r in merged.collect()}
        waiting = []
        for us in sorted(micros):
            as_of = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=us)
            steps = [step for step in ("past", "forecast") if (us, step) not in done]
            if len(steps) == 2:
                waiting.append(as_of)
            elif steps:  # Stopped between its merges, so it comes before those that wait.
                refresh_stores(spark, tables, root, as_of, steps)
        if len(waiting) == 1:
            refresh_stores(spark, tables, root, waiting[0])
        elif waiting:
            backfill_stores(spark, tables, root, waiting)

    stream = landed_stream(spark, ticks, "as_of timestamp", None, fmt="json")
    return _foreach(stream, run, checkpoint)
