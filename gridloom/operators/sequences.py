"""Sliding model sequences and distributed batch scoring.

Sequences are a sliding window frame per series; scoring is an Arrow-batched
iterator Pandas UDF that loads the caller's model once per task and predicts
whole batches with NumPy, the only Python on the data path.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridloom.operators.stretches import DAYS, stretches_before, with_stretches
from gridloom.session import ship_package

PredictFn = Callable[[np.ndarray], np.ndarray]

BLOCK_ROWS = 10_000


def sliding_sequences(df: DataFrame, vector: str, keys: Sequence[str], t: str,
                      length: int = 24, out: str = "seq", end: str = "end_date",
                      days: int | None = None) -> DataFrame:
    """Overlapping windows of ``length`` consecutive rows per series, stride one.

    Each row from the ``length``-th on yields the window ending at it (``n``
    rows give ``n - length + 1`` windows, none when fewer). Rows are counted,
    so a window may span missing hours. Output: ``*keys, end, out`` where
    ``out`` is ``length`` vectors in time order.

    One task cuts a whole series. For series too long for that, ``days`` (a
    number of days that one task can sort) shares them among tasks with the same
    result. Without ``keys`` the table is one series, and is always shared.
    """
    parts, order = list(keys), t
    if days is not None or not keys:
        df, parts, order = _overlapping_blocks(df, keys, t, length, days or DAYS), ["_block"], "_position"
    w = (Window.partitionBy(*parts).orderBy(F.col(order).asc())
         .rowsBetween(-(length - 1), Window.currentRow))
    return (df.withColumn(out, F.collect_list(F.col(vector)).over(w))
              .where(F.size(out) == length)
              .select(*keys, F.col(t).alias(end), out))


def _overlapping_blocks(df: DataFrame, keys: Sequence[str], t: str, length: int, days: int,
                        rows: int = BLOCK_ROWS) -> DataFrame:
    """Deal each series into blocks of ``rows`` consecutive rows, each with a copy
    of the ``length - 1`` rows before it.

    Adds ``_position``, the row's place in its series, and ``_block``. The copied
    rows are too few to end a window of ``length`` rows themselves.
    """
    rows = max(rows, length)
    cut = with_stretches(df, keys, t, days)
    earlier = cut.groupBy("_stretch").count().select(
        "_stretch", F.coalesce(F.sum("count").over(stretches_before(keys)), F.lit(0)).alias("_earlier"))
    place = F.row_number().over(Window.partitionBy("_stretch").orderBy(F.col(t).asc()))
    placed = cut.join(earlier, "_stretch").withColumn("_position", F.col("_earlier") + place - 1)
    number = F.floor(F.col("_position") / rows)
    borrowed = F.col("_position") % rows > rows - length
    numbers = F.when(borrowed, F.array(number, number + 1)).otherwise(F.array(number))
    return (placed.withColumn("_number", F.explode(numbers))
            .withColumn("_block", F.struct(*keys, "_number")))


def score_sequences(df: DataFrame, make_predict_fn: Callable[[], PredictFn],
                    seq: str = "seq", shape: tuple[int, int] = (24, 22),
                    out: str = "score") -> DataFrame:
    """Score every sequence with a caller-supplied model.

    ``make_predict_fn`` is called once per task and returns
    ``predict(x) -> y`` where ``x`` is a float array ``(n, *shape)`` with NaN
    for missing values and ``y`` has one number per sequence. A NaN result
    becomes null.
    """
    steps, width = shape
    ship_package(df.sparkSession)

    @F.pandas_udf(T.DoubleType())
    def _score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        predict = make_predict_fn()
        for batch in batches:
            if len(batch) == 0:
                yield pd.Series([], dtype="float64")
                continue
            x = np.array(batch.tolist(), dtype=np.float64).reshape(len(batch), steps, width)
            yield pd.Series(np.asarray(predict(x), dtype=np.float64).reshape(-1))

    scored = df.withColumn(out, _score(F.flatten(F.col(seq))))
    return scored.withColumn(out, F.nanvl(F.col(out), F.lit(None).cast("double")))


def mean_of_first_feature() -> PredictFn:
    """A fixed linear test model: the mean of the first feature over the
    sequence's steps (NaN if any step lacks it)."""
    return lambda x: x[:, :, 0].mean(axis=1)
