"""Helpers to run Arrow functions over DataFrames and to stage results."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import StructType

from gridloom.session import new_run_dir, ship_package

SLICE_BYTES = 2 << 20


def stage(frame: DataFrame, name: str, **options) -> DataFrame:
    """Write ``frame`` to the shared folder and read it back: cuts the lineage."""
    spark = frame.sparkSession
    path = new_run_dir(spark, name)
    frame.write.options(**options).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


TYPES = {"int": T.IntegerType(), "long": T.LongType(), "double": T.DoubleType(), "boolean": T.BooleanType(),
         "string": T.StringType(), "binary": T.BinaryType()}


def schema_of(fields: str) -> StructType:
    """A schema from "name type, ..." text, also where no Spark session is."""
    pairs = [field.split() for field in fields.split(",")]
    return StructType([T.StructField(name, TYPES[kind]) for name, kind in pairs])


def free_memory() -> None:
    """Hand freed memory back to the system. Python workers live on after a task,
    and several share a machine with their executor."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tidy(function: Callable) -> Callable:
    """``function`` over a task's batches, with free_memory at its end."""
    def run(batches):
        try:
            yield from function(batches)
        finally:
            free_memory()

    return run


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of at most SLICE_BYTES of text (or one row)."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0).cast(pa.int64()))
    ends = np.cumsum(sizes)
    at = 0
    while at < len(sizes):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + SLICE_BYTES, "right")))
        yield batch.slice(at, to - at)
        at = to


def arrow_table(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    """A batch of ``schema`` from arrays, lists or NumPy arrays by name."""
    made = []
    for field in schema:
        value = columns[field.name]
        if isinstance(value, pa.ChunkedArray):
            value = value.combine_chunks()
        made.append(value if isinstance(value, pa.Array) and value.type == field.type
                    else value.cast(field.type) if isinstance(value, pa.Array)
                    else pa.array(value, field.type))
    return pa.RecordBatch.from_arrays(made, schema=schema)


def arrow_schema(fields: StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(fields)


def without(frame: DataFrame, names: list[str]) -> DataFrame:
    """Drop the columns that results of these names replace."""
    taken = {name.lower() for name in names}
    return frame.select(*[quoted(c) for c in frame.columns if c.lower() not in taken])


def quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def add_columns(frame: DataFrame, text: str, fields: str,
                compute: Callable, begin: bool = False) -> DataFrame:
    """Add columns computed from each slice of rows, without a shuffle.

    ``compute`` gets a batch whose column ``text_`` is the text (or the bytes of
    a binary column) and returns the new columns by name; all columns of ``frame`` are kept, but for those that
    the new ones replace.
    With ``begin``, ``compute`` is called without arguments at each task's start
    and returns that function, so that what it remembers ends with the task.
    """
    ship_package(frame.sparkSession)
    new = schema_of(fields)
    kept = without(frame, new.names).columns
    kind = "binary" if frame.select(quoted(text)).dtypes[0][1] == "binary" else "string"
    source = frame.select(quoted(text).cast(kind).alias("text_"),
                          F.struct(F.lit(0).alias("none_"), *[quoted(c) for c in kept if c != text]).alias("row_"))
    result = StructType([*source.schema, *new])

    def run(batches):
        schema, made = arrow_schema(result), compute() if begin else compute
        for batch in batches:
            for part in slices(batch, "text_"):
                yield arrow_table({"text_": part.column("text_"), "row_": part.column("row_"), **made(part)}, schema)

    made = source.mapInArrow(tidy(run), result)
    return made.select(*[F.col("text_").alias(c) if c == text else F.col("row_").getField(c).alias(c) for c in kept], *new.names)


def summed(frame: DataFrame, total: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int) -> np.ndarray:
    """The sum over all tasks of an array of ``size`` float64 numbers that
    ``total`` makes of a task's batches. Spark adds up each position on its own,
    so no task holds the arrays of all others and the driver gets one array."""
    ship_package(frame.sparkSession)

    def parts(batches):
        made = np.asarray(total(batches), np.float64)
        yield pa.RecordBatch.from_arrays([pa.array([made], pa.list_(pa.float64()))], names=["numbers"])

    numbers = frame.mapInArrow(tidy(parts), "numbers array<double>").select(F.posexplode("numbers").alias("at", "number"))
    out = np.zeros(size)
    for row in numbers.where("number != 0").groupBy("at").agg(F.sum("number").alias("number")).collect():
        out[row["at"]] = row["number"]
    return out
