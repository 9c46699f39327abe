"""A quality score for texts: kernel ridge regression on layout statistics.

Each text becomes a few statistics. Random Fourier features of them approximate a
Gaussian kernel, so that ridge regression on the features is one small linear
system, whose sums each task computes for its rows. An isotonic fit on other rows
then turns the raw score into the share of good texts at that score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.llm.frames import add_columns, summed
from gridloom.llm.quality_rules import repeated_words
from gridloom.llm.words import flat, per_row

FEATURES = 256
WIDTH = 1.5  # of the kernel, in standard deviations of a statistic per root of their number
RIDGE = 1e-3
BINS = 2048
#: Classes of bytes whose shares are statistics; other bytes are lower-case letters and the like.
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"\n", b".", b",", b"!", b"?", b"|", b"#*$%&<>", b"@^~=+_/\\", b"()[]{}", b"'\"`", b"-:;", bytes(range(128, 256)), b" "]
CLASS_OF = np.zeros(256, dtype=np.int64)
for _i, _members in enumerate(CLASSES, 1):
    CLASS_OF[list(_members)] = _i
STATISTICS = len(CLASSES) + 4


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS numbers for each text."""
    data, rows = flat(texts)
    repeated, starts, ends, first = repeated_words(data, rows)
    n_words, sizes = np.maximum(1, np.diff(first)), np.diff(rows)
    length = (ends - starts).astype(float)
    mean = per_row(length, first) / n_words
    spread = np.sqrt(np.maximum(0, per_row(length * length, first) / n_words - mean**2))
    kinds = CLASS_OF[data]
    shares = np.array([np.bincount(kinds[a:b], minlength=len(CLASSES) + 1)[1:] for a, b in zip(rows[:-1], rows[1:])]).reshape(-1, len(CLASSES))
    return np.column_stack([np.log1p(np.diff(first)), np.log1p(mean), np.log1p(spread), repeated / n_words,
                            np.sqrt(shares / np.maximum(1, sizes)[:, None])])


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``statistics``, packed float64 numbers; null counts as empty."""
    return add_columns(docs, text, "statistics binary", lambda batch: {"statistics": [x.tobytes() for x in statistics(batch.column("text_"))]})


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: np.ndarray  # the calibrated score of each bin of raw scores

    def features(self, x: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(7)
        turn = random.normal(size=(STATISTICS, FEATURES)) / (WIDTH * np.sqrt(STATISTICS))
        shift = random.uniform(0, 2 * np.pi, FEATURES)
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        return np.column_stack([np.cos(x @ turn + shift) * np.sqrt(2 / FEATURES), np.ones(len(x))])

    def bins(self, x: np.ndarray) -> np.ndarray:
        """Raw scores from -0.5 to 1.5 as bins."""
        return np.clip((self.features(x) @ self.weights + 0.5) * (BINS / 2), 0, BINS - 1).astype(np.int64)


def unpack(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, STATISTICS)


def isotonic(good: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The non-decreasing shares closest to ``good / count``, by pooling bins
    that are out of order; empty bins lie on a line between their neighbours."""
    filled = np.flatnonzero(count)
    if not len(filled):
        return np.full(len(count), 0.5)
    pools: list[list[float]] = []
    for g, n in zip(good[filled].tolist(), count[filled].tolist()):
        pools.append([g, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    shares = np.repeat([g / n for g, n, _ in pools], [int(k) for *_, k in pools])
    return np.interp(np.arange(len(count)), filled, shares)


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit on rows with ``statistics``, ``label`` (0 or 1) and ``calibrate``,
    which marks the rows that only set the final scale. Without rows, every
    text scores 0.5."""
    s = STATISTICS

    def moments(batches):
        sums = np.zeros(2 * s + 1)
        for batch in batches:
            x = unpack(batch.column("statistics"))
            sums += np.concatenate([x.sum(axis=0), (x * x).sum(axis=0), [len(x)]])
        return sums

    sums = summed(labelled.select("statistics"), moments, 2 * s + 1)
    n = max(1, sums[-1])
    mean = sums[:s] / n
    model = QualityModel(mean, np.sqrt(np.maximum(sums[s:2 * s] / n - mean**2, 1e-6)), np.zeros(FEATURES + 1), np.zeros(BINS))
    d = FEATURES + 1

    def equations(batches):
        square, product = np.zeros((d, d)), np.zeros(d)
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.slice(at, 4096)
                x = model.features(unpack(part.column("statistics")))
                square += x.T @ x
                product += x.T @ np.asarray(part.column("label"), np.float64)
        return np.concatenate([square.ravel(), product])

    sums = summed(labelled.where("not calibrate").select("statistics", "label"), equations, d * d + d)
    square = sums[:d * d].reshape(d, d)
    model.weights = np.linalg.solve(square + RIDGE * max(1.0, square[-1, -1]) * np.diag([1.0] * FEATURES + [1e-6]), sums[d * d:])

    def by_bin(batches):
        sums = np.zeros((2, BINS))
        for batch in batches:
            bins = model.bins(unpack(batch.column("statistics")))
            sums += [np.bincount(bins, np.asarray(batch.column("label"), np.float64), BINS), np.bincount(bins, minlength=BINS)]
        return sums.ravel()

    good, count = summed(labelled.where("calibrate").select("statistics", "label"), by_bin, 2 * BINS).reshape(2, BINS)
    model.steps = isotonic(good, count)
    return model


def score_quality(rows: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the estimated chance from 0 to 1 that a text is good, to
    rows with ``statistics``."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    return add_columns(rows, "statistics", "score double", lambda batch: {"score": shared.value.steps[shared.value.bins(unpack(batch.column("text_")))]})
