"""Streaming reads of landing folders and running a stream to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def landed_stream(spark: SparkSession, folder: str, schema: T.StructType,
                  files_per_batch: int | None = 1, fmt: str = "parquet") -> DataFrame:
    """Stream the files landing in ``folder``, oldest first, with a declared
    schema; each micro-batch takes at most ``files_per_batch`` new files, or all
    of them if that is None."""
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder)


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now, in rate-limited micro-batches, and
    stop. Rerunning with the same checkpoint resumes after the last committed
    batch."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
