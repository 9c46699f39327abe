"""Incremental history and forecast stores.

Two merge rules keep the stores current:

* **append new keys** (past store): stored rows win; only batch rows with an
  unseen key are appended. Replaying a batch appends nothing.
* **replace from batch** (forecast store): per series, stored rows from the
  batch's first hour on are dropped, stored rows after the batch's end
  included, and the batch is inserted. Series absent from the batch keep
  their rows; an empty batch changes nothing. Replaying gives the same store.

Each rule has a pure ``(old, new) -> DataFrame`` form and a writer over a
Parquet table partitioned by ``utc_day`` (the UTC date of ``date``). The writers
stage the batch once below the run folder (cutting its lineage, so an executor
lost later never recomputes the feature joins) and touch only the day partitions
they must. Rows are counted by day and the counts kept in the store, so that its
total needs no scan of unchanged days (see :func:`total_rows`). Writers assume a single writer per store.

Days are replaced in two steps: their whole new content is staged below
``_merges`` in the store, which readers skip, and then overwrites them. If a
merge stops in between, the next one first puts the staged days in place (see
:func:`finish_merges`), so no stored row is lost. Staged folders marked
``_DONE`` are no longer needed; the library leaves their removal to you.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridloom.operators.dedup import keep_last, one_per_key
from gridloom.plans.features import build_feeds, feature_table_forecast, feature_table_past
from gridloom.plans.history import feature_history
from gridloom.session import has_data_files, mark, marked, path_exists, read_text, write_file
from gridloom.sources.tables import Tables

KEYS = ["site_id", "date"]
SERIES = ["site_id"]
PARTITION = "utc_day"
MERGES = "_merges"
COUNTS = "_row_counts.json"  # rows of each day; null for days to count anew
DAY_MARK = "_day_mark"  # set on rows that only stand for a replaced day

AUDIT_SCHEMA = T.StructType([
    T.StructField("as_of", T.TimestampType()),
    T.StructField("store", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("batch_rows", T.LongType()),
    T.StructField("new_rows", T.LongType()),
    T.StructField("total_rows", T.LongType()),
    T.StructField("first_date", T.TimestampType()),
    T.StructField("last_date", T.TimestampType()),
])


# ---------------------------------------------------------------------------
# Pure merge rules
# ---------------------------------------------------------------------------

def append_new_keys(old: DataFrame | None, new: DataFrame,
                    keys: Sequence[str] = KEYS) -> DataFrame:
    """Every old row unchanged plus each new row whose key is not stored."""
    if old is None:
        return new
    return old.unionByName(new.join(old.select(*keys), list(keys), "left_anti"))


def batch_cutoffs(new: DataFrame, series: Sequence[str] = SERIES, t: str = "date"
                  ) -> DataFrame:
    """The first hour of the batch per series; one small row per series."""
    return new.groupBy(*series).agg(F.min(t).alias("_cutoff"))


def rows_before_batch(old: DataFrame, new: DataFrame, series: Sequence[str] = SERIES,
                      t: str = "date") -> DataFrame:
    """Stored rows strictly before the batch's first hour of their series,
    or of a series the batch does not hold."""
    return (old.join(batch_cutoffs(new, series, t), list(series), "left")
               .where(F.col("_cutoff").isNull() | (F.col(t) < F.col("_cutoff")))
               .drop("_cutoff"))


def replace_from(old: DataFrame | None, new: DataFrame, series: Sequence[str] = SERIES,
                 t: str = "date") -> DataFrame:
    """Per series, stored rows before the batch's first hour plus the batch."""
    if old is None:
        return new
    return rows_before_batch(old, new, series, t).unionByName(new)


# ---------------------------------------------------------------------------
# Stored tables
# ---------------------------------------------------------------------------

def _with_day(df: DataFrame, t: str) -> DataFrame:
    return df.withColumn(PARTITION, F.to_date(F.col(t)))


def read_store(spark: SparkSession, path: str, schema: T.StructType,
               since: dt.date | None = None, until: dt.date | None = None
               ) -> DataFrame | None:
    """The stored rows (without the partition column), or None if absent.

    With ``since`` or ``until``, only the day partitions from that time's day on,
    or up to it, are read; their other hours are included.
    """
    if not path_exists(spark, path):
        return None
    full = T.StructType([*schema.fields, T.StructField(DAY_MARK, T.BooleanType()),
                         T.StructField(PARTITION, T.DateType())])
    rows = spark.read.schema(full).parquet(path).where(F.col(DAY_MARK).isNull()).drop(DAY_MARK)
    if since is not None:
        rows = rows.where(F.col(PARTITION) >= F.to_date(F.lit(since)))
    if until is not None:
        rows = rows.where(F.col(PARTITION) <= F.to_date(F.lit(until)))
    return rows.drop(PARTITION)


def _observed(df: DataFrame, t: str) -> tuple[DataFrame, Observation]:
    """``df`` with its row count and time range observed by the action that
    writes it."""
    seen = Observation()
    return df.observe(seen, F.count(F.lit(1)).alias("n"), F.min(t).alias("lo"), F.max(t).alias("hi")), seen


def _metrics(seen: Observation, written: DataFrame, t: str) -> dict:
    """The observed metrics, or, when adaptive execution replaced an empty
    input by an empty relation and nothing was observed, the same aggregate
    over the written rows."""
    try:
        return seen.get
    except Exception:
        return written.agg(F.count(F.lit(1)).alias("n"), F.min(t).alias("lo"),
                           F.max(t).alias("hi")).first().asDict()


def stage_observed(df: DataFrame, path: str, t: str) -> tuple[DataFrame, dict]:
    """Write ``df`` once to ``path`` and read it back, so that later steps don't
    recompute its plan. Also returns the written rows' count and time range,
    taken while writing rather than by another pass."""
    observed, seen = _observed(df, t)
    observed.write.mode("overwrite").parquet(path)
    staged = df.sparkSession.read.schema(df.schema).parquet(path)
    return staged, _metrics(seen, staged, t)


def _write_days(rows: DataFrame, path: str, mode: str) -> None:
    # Rows gather by day, and adaptive execution splits a large day among tasks.
    (rows.hint("rebalance", F.col(PARTITION)).write.mode(mode)
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(PARTITION).parquet(path))


def _row_counts(spark: SparkSession, store_path: str) -> dict[str, int | None] | None:
    """The kept row counts by day, or None if there are none or their writer was
    stopped halfway."""
    try:
        return json.loads(read_text(spark, f"{store_path}/{COUNTS}") or "null")
    except json.JSONDecodeError:
        return None


def count_anew(spark: SparkSession, store_path: str, days: Sequence[dt.date | None]) -> None:
    """Forget the row counts of ``days``; every writer does so before it changes them."""
    known = _row_counts(spark, store_path)
    if known is not None:
        changing = {str(day or ""): None for day in days}
        write_file(spark, f"{store_path}/{COUNTS}", json.dumps(known | changing).encode())


def total_rows(spark: SparkSession, store_path: str) -> int:
    """Number of rows in the store. Only days that changed since they were last
    counted are read; a store without counts is read once."""
    known = _row_counts(spark, store_path)
    day = F.coalesce(F.col(PARTITION).cast("string"), F.lit(""))
    rows = (spark.read.schema(f"{DAY_MARK} boolean, {PARTITION} date").parquet(store_path)
            .where(F.col(DAY_MARK).isNull()))
    if known is not None:
        changed = [d for d, n in known.items() if n is None]
        if not changed:
            return sum(known.values())
        rows = rows.where(day.isin(changed))
    counted = {r["day"]: r["count"] for r in rows.groupBy(day.alias("day")).count().collect()}
    counts = {d: n for d, n in (known or {}).items() if n is not None} | counted
    write_file(spark, f"{store_path}/{COUNTS}", json.dumps(counts).encode())
    return sum(counts.values())


def stage_days(rows: DataFrame, days: Sequence[dt.date], store_path: str, t: str) -> str:
    """Stage ``rows`` as the whole new content of ``days``, out of readers' sight.

    Each day also gets a marked row, so that putting the days in place replaces
    those that are left empty too. Returns the staged folder.
    """
    spark = rows.sparkSession
    count_anew(spark, store_path, days)
    marks = spark.createDataFrame([(day, True) for day in days], f"{PARTITION} date, {DAY_MARK} boolean")
    path = f"{store_path}/{MERGES}/{uuid.uuid4().hex}"
    _with_day(rows, t).unionByName(marks, allowMissingColumns=True).write.parquet(path)
    mark(spark, path, "_READY")
    return path


def put_days(spark: SparkSession, store_path: str, staged: str) -> None:
    """Replace the store's days that the folder ``staged`` holds; repeatable."""
    _write_days(spark.read.parquet(staged), store_path, "overwrite")
    mark(spark, staged, "_DONE")


def finish_merges(spark: SparkSession, store_path: str) -> None:
    """Put days in place that a merge staged in full before it was interrupted."""
    merges = f"{store_path}/{MERGES}"
    for staged in sorted(marked(spark, merges, "_READY") - marked(spark, merges, "_DONE")):
        put_days(spark, store_path, staged)


def merge_append(spark: SparkSession, store_path: str, batch: DataFrame, staging: str,
                 keys: Sequence[str] = KEYS, t: str = "date") -> dict:
    """Merge ``batch`` into the store at ``store_path`` with stored rows winning.

    Creates the store if absent. Rows with unseen keys are appended straight
    into the store: appending never deletes, and a replay finds its keys
    already stored. Returns the audit fields.
    """
    finish_merges(spark, store_path)
    staged, stats = stage_observed(one_per_key(batch, keys), f"{staging}/batch", t)
    batch_rows, lo, hi = int(stats["n"]), stats["lo"], stats["hi"]
    if read_store(spark, store_path, staged.schema) is None:
        _write_days(_with_day(staged, t), store_path, "append")
        return dict(action="created", batch_rows=batch_rows, new_rows=batch_rows,
                    total_rows=batch_rows, first_date=lo, last_date=hi)
    total = before = total_rows(spark, store_path)
    if batch_rows:
        same_days = read_store(spark, store_path, staged.schema, lo, hi)
        count_anew(spark, store_path, [None, *_days_between(lo, hi)])
        _write_days(_with_day(staged.join(same_days.select(*keys), list(keys), "left_anti"), t), store_path, "append")
        total = total_rows(spark, store_path)
    return dict(action="appended", batch_rows=batch_rows, new_rows=total - before,
                total_rows=total, first_date=lo, last_date=hi)


def _days_between(lo: dt.datetime | None, hi: dt.datetime | None) -> list[dt.date]:
    """The UTC days from ``lo`` to ``hi``, as collected from Spark."""
    if lo is None:
        return []
    first, last = (x.astimezone(dt.timezone.utc).date() for x in (lo, hi))
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def merge_replace(spark: SparkSession, store_path: str, batch: DataFrame, staging: str,
                  keys: Sequence[str] = KEYS, series: Sequence[str] = SERIES,
                  t: str = "date") -> dict:
    """Merge ``batch`` into the store at ``store_path`` by replace-from-batch.

    Only the day partitions that hold a dropped stored row or a batch row are
    rewritten (dynamic partition overwrite, every surviving row of those days
    kept, other series included). An empty batch is a no-op. The new content of
    the affected days is staged first, so the store is never read while it is
    overwritten. Returns the audit fields.
    """
    finish_merges(spark, store_path)
    staged, stats = stage_observed(one_per_key(batch, keys), f"{staging}/batch", t)
    batch_rows, lo, hi = int(stats["n"]), stats["lo"], stats["hi"]
    if read_store(spark, store_path, staged.schema) is None:
        _write_days(_with_day(staged, t), store_path, "append")
        return dict(action="created", batch_rows=batch_rows, new_rows=batch_rows,
                    total_rows=batch_rows, first_date=lo, last_date=hi)
    if batch_rows == 0:
        return dict(action="replaced", batch_rows=0, new_rows=0,
                    total_rows=total_rows(spark, store_path), first_date=None, last_date=None)
    # No stored row before the batch's first day is dropped or rewritten.
    recent = read_store(spark, store_path, staged.schema, since=lo)
    cutoffs = batch_cutoffs(staged, series, t)
    flagged = (recent.join(cutoffs, list(series), "left")
                  .withColumn("_drop", F.col("_cutoff").isNotNull() & (F.col(t) >= F.col("_cutoff")))
                  .drop("_cutoff"))
    dropped_days = _with_day(flagged.where("_drop"), t).select(PARTITION)
    batch_days = _with_day(staged, t).select(PARTITION)
    affected = [r[PARTITION] for r in dropped_days.union(batch_days).distinct().collect()]
    affected_lit = [F.lit(d) for d in affected]
    kept_in_affected = (_with_day(flagged.where(~F.col("_drop")).drop("_drop"), t)
                        .where(F.col(PARTITION).isin(affected_lit)).drop(PARTITION))
    put_days(spark, store_path, stage_days(kept_in_affected.unionByName(staged), affected, store_path, t))
    return dict(action="replaced", batch_rows=batch_rows, new_rows=batch_rows,
                total_rows=total_rows(spark, store_path), first_date=lo, last_date=hi)


def upsert_latest(spark: SparkSession, store_path: str, batch: DataFrame, keys: Sequence[str],
                  order: Sequence[str], t: str) -> int:
    """Keyed upsert: per key the row with the greatest ``order`` wins, among
    the stored row and the batch rows. Idempotent, so a replayed batch
    changes nothing; an older row arriving late never replaces a newer one.

    Only day partitions from the batch's first day to its last are read, and
    only those it has rows of rewritten; the batch is persisted while it is used
    twice (a micro-batch, for instance). Returns the number of batch rows.
    """
    finish_merges(spark, store_path)
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = [r[PARTITION] for r in _with_day(batch, t).select(PARTITION).distinct().collect()]
        if not days:
            return 0
        old = read_store(spark, store_path, batch.schema, min(days), max(days))
        merged = batch
        if old is not None:
            in_days = (_with_day(old, t).where(F.col(PARTITION).isin([F.lit(d) for d in days]))
                       .drop(PARTITION))
            merged = in_days.unionByName(batch)
        put_days(spark, store_path, stage_days(keep_last(merged, keys, order), days, store_path, t))
        return batch.count()
    finally:
        batch.unpersist()


def audit_row(spark: SparkSession, as_of: dt.datetime, store: str, fields: dict) -> DataFrame:
    """One audit row describing one merge."""
    return spark.createDataFrame([(as_of, store, fields["action"], fields["batch_rows"],
                                   fields["new_rows"], fields["total_rows"],
                                   fields["first_date"], fields["last_date"])], AUDIT_SCHEMA)


def append_audit(spark: SparkSession, audit_path: str, row: DataFrame) -> None:
    """Append audit rows to the audit table."""
    row.coalesce(1).write.mode("append").parquet(audit_path)


def read_audit(spark: SparkSession, audit_path: str) -> DataFrame:
    if not has_data_files(spark, audit_path):
        return spark.createDataFrame([], AUDIT_SCHEMA)
    return spark.read.schema(AUDIT_SCHEMA).parquet(audit_path)


# ---------------------------------------------------------------------------
# One refresh run
# ---------------------------------------------------------------------------

def store_paths(root: str) -> dict[str, str]:
    return {"past": f"{root}/past", "forecast": f"{root}/forecast",
            "audit": f"{root}/audit", "staging": f"{root}/_staging"}


def refresh_stores(spark: SparkSession, tables: Tables, root: str, as_of: dt.datetime,
                   steps: Sequence[str] = ("past", "forecast")) -> dict[str, str]:
    """One incremental run at ``as_of``: build both feature tables, merge the
    past batch by append-new-keys and the forecast batch by replace-from-batch,
    and append one audit row per store after its merge.

    ``steps`` runs a subset of the merges, in order (``past`` then
    ``forecast``); rerunning a whole run after an interruption leaves the
    stores an uninterrupted run gives. Returns where each merged batch is staged.
    """
    stamp = f"{as_of.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
    feeds = build_feeds(tables, as_of).persist()
    try:
        batches = {"past": feature_table_past(feeds), "forecast": feature_table_forecast(feeds)}
        return merge_run(spark, root, as_of, {step: batch for step, batch in batches.items() if step in steps}, stamp)
    finally:
        feeds.unpersist()


def merge_run(spark: SparkSession, root: str, as_of: dt.datetime, batches: dict[str, DataFrame],
              stamp: str) -> dict[str, str]:
    """Merge one run's ``past`` and ``forecast`` tables, or one of them, into the
    stores, each followed by its audit row. Returns where each batch is staged."""
    paths = store_paths(root)
    for step, batch in batches.items():
        merge = merge_append if step == "past" else merge_replace
        fields = merge(spark, paths[step], batch, f"{paths['staging']}/{stamp}/{step}")
        append_audit(spark, paths["audit"], audit_row(spark, as_of, step, fields))
    return {step: f"{paths['staging']}/{stamp}/{step}/batch" for step in batches}


def backfill_stores(spark: SparkSession, tables: Tables, root: str, as_ofs: Sequence[dt.datetime]) -> None:
    """:func:`refresh_stores` at each of ``as_ofs``, in order of time.

    The feature tables of all runs are built at once, so that each feed is read once
    and not once for each run. The runs then merge one after the other, each into the
    stores that the one before it left."""
    stamp = f"backfill-{uuid.uuid4().hex[:8]}"
    built = {}
    for step in ("past", "forecast"):
        path = f"{store_paths(root)['staging']}/{stamp}/{step}"
        rows = feature_history(tables, as_ofs, past=step == "past").withColumn("run", F.unix_micros("as_of"))
        rows.hint("rebalance", "run").write.partitionBy("run").parquet(path)
        built[step] = spark.read.schema(rows.schema).parquet(path)
    for i, as_of in enumerate(sorted(as_ofs)):
        run = F.col("run") == F.unix_micros(F.lit(as_of))
        merge_run(spark, root, as_of, {step: rows.where(run).drop("run", "as_of") for step, rows in built.items()}, f"{stamp}/{i}")


def store_summary(spark: SparkSession, root: str, schema_of: dict[str, T.StructType]
                  ) -> DataFrame:
    """Per store and site: rows, first and last date."""
    parts = []
    for store, schema in schema_of.items():
        df = read_store(spark, store_paths(root)[store], schema)
        if df is None:
            continue
        parts.append(df.groupBy("site_id").agg(
            F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"),
            F.max("date").alias("last_date")).select(
            F.lit(store).alias("store"), "site_id", "rows", "first_date", "last_date"))
    if not parts:
        schema = "store string, site_id string, rows bigint, first_date timestamp, last_date timestamp"
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
