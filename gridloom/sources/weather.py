"""Weather service responses: nested JSON payloads with ``days[].hours[]``.

Payloads are parsed with a declared schema (no inference) in one pass. Text
that is not well-formed JSON lands in the corrupt-record column; an error
object parses but has no ``days``. Both are invalid and are kept aside with
their ``doc_id``. Flattening is two generators over the parsed arrays, so it
runs inside the scan's stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridloom.functions.time import (combine_date_time, floor_hour,
                                     localize_wall_time, nan_to_null)
from gridloom.operators.dedup import keep_last
from gridloom.schemas import CORRUPT_RECORD, WEATHER_MEASURES, WEATHER_PAYLOAD

RESPONSE_DAYS = 9  # that a response reaches beyond its request, at most


def parse_payloads(docs: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed payload), ``valid`` and ``timezone``.

    ``valid`` is true when the payload is one well-formed JSON object with a
    ``days`` array. It is read as the only element of an array, as text after
    the object would otherwise go unnoticed.
    """
    elements = F.from_json(F.concat(F.lit("["), "payload", F.lit("]")), T.ArrayType(WEATHER_PAYLOAD))
    parsed = (docs.withColumn("doc", elements)
                  .withColumn("doc", F.when(F.size("doc") == 1, F.col("doc").getItem(0))))
    valid = F.col("doc.days").isNotNull()
    return (parsed.withColumn("valid", F.coalesce(valid, F.lit(False)))
                  .withColumn("timezone", F.when(F.col("valid"), F.col("doc.timezone"))))


def read_payload_files(spark, path: str) -> DataFrame:
    """Weather responses landed as JSON files (one document per file, pretty
    printed or not), read with the declared payload schema into the shape
    :func:`parse_payloads` produces: ``doc`` (the parsed payload), ``valid``,
    ``timezone`` and ``source_file``. Unreadable text lands in the corrupt
    record field and marks the document invalid."""
    docs = (spark.read.schema(WEATHER_PAYLOAD)
            .option("multiLine", "true")
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT_RECORD)
            .json(path))
    packed = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("doc"),
                         F.input_file_name().alias("source_file"))
    valid = F.col(f"doc.{CORRUPT_RECORD}").isNull() & F.col("doc.days").isNotNull()
    return (packed.withColumn("valid", F.coalesce(valid, F.lit(False)))
                  .withColumn("timezone", F.when(F.col("valid"), F.col("doc.timezone"))))


def payload_summary(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, station, request_kind, valid, n_days,
    n_hours, timezone``. Days without hours add no hours."""
    parsed = parse_payloads(docs)
    n_hours = F.aggregate(
        F.col("doc.days"), F.lit(0),
        lambda acc, d: acc + F.coalesce(F.size(d.getField("hours")), F.lit(0)))
    return parsed.select(
        "doc_id", "station", "request_kind", "valid",
        F.when(F.col("valid"), F.size("doc.days")).otherwise(0).cast("int").alias("n_days"),
        F.when(F.col("valid"), n_hours).otherwise(0).cast("int").alias("n_hours"),
        "timezone")


def invalid_payloads(docs: DataFrame) -> DataFrame:
    """Documents that cannot be used, with their ``doc_id`` and a reason."""
    parsed = parse_payloads(docs)
    reason = (F.when(F.col("doc").isNull(), F.lit("malformed json"))
              .otherwise(F.lit("no days")))
    return (parsed.where(~F.col("valid"))
                  .select("doc_id", "station", "request_kind", "requested_utc",
                          reason.alias("reason")))


def flatten_hours(docs: DataFrame, keep: tuple[str, ...] = ("doc_id", "station",
                                                             "request_kind")) -> DataFrame:
    """One row per hour entry of every valid payload; ``docs`` carries the
    raw ``payload`` text or is already parsed (:func:`parse_payloads`,
    :func:`read_payload_files`).

    Columns: ``keep``, ``day_text``, ``hour_text``, ``epoch`` (null where the
    request did not ask for it), ``timezone``, ``wall`` (day plus hour as a
    zone-less time), ``date`` (the instant of ``wall`` in the payload's zone,
    floored to the hour; null when the wall time is ambiguous) and the eleven
    measures. A day without hours gives no rows; repeated entries stay.
    """
    parsed = docs if "doc" in docs.columns else parse_payloads(docs)
    days = parsed.where(F.col("valid")).select(*keep, "timezone",
                                               F.explode("doc.days").alias("d"))
    hours = days.select(*keep, "timezone", F.col("d.datetime").alias("day_text"),
                        F.explode("d.hours").alias("h"))
    wall = combine_date_time("day_text", F.col("h.datetime"))
    return hours.select(
        *keep, "day_text",
        F.col("h.datetime").alias("hour_text"),
        F.col("h.datetimeEpoch").try_cast("bigint").alias("epoch"),
        "timezone",
        wall.alias("wall"),
        floor_hour(localize_wall_time(wall, F.col("timezone"))).alias("date"),
        *[nan_to_null(F.col(f"h.{m}").try_cast("double")).alias(m) for m in WEATHER_MEASURES])


def latest_requests(docs: DataFrame, as_of, since=None) -> DataFrame:
    """Per station and request kind, the document with the greatest
    ``requested_utc`` at or before ``as_of`` (ties: greatest ``doc_id``).

    The choice reads only the small key columns. The payloads of the chosen
    documents are fetched by a semi-join with those requested since the oldest
    chosen one, so that older payloads never leave the scan. With ``since``, only
    documents requested from then on count, and older ones are not read at all.
    """
    if since is not None:
        docs = docs.where(F.col("requested_utc") >= F.lit(since))
    keys = (docs.where(F.col("requested_utc") <= F.lit(as_of))
                .select("station", "request_kind", "requested_utc", "doc_id"))
    chosen = keep_last(keys, ["station", "request_kind"], ["requested_utc", "doc_id"])
    oldest = since or chosen.agg(F.min("requested_utc")).first()[0]
    recent = docs.where(F.col("requested_utc").between(F.lit(oldest), F.lit(as_of)))
    return recent.join(chosen.select("doc_id"), "doc_id", "left_semi")
