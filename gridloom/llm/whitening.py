"""Whitening of vectors along the main axes of their covariance.

The axes are eigenvectors of the covariance matrix, which is never built: the
block Jacobi-Davidson method only needs its products with a few vectors, and each
of these is one pass over the rows, centred before anything is multiplied. The
method keeps a small subspace, takes the best eigenvectors in it (Rayleigh-Ritz),
solves a projected correction equation for each by a few steps of MINRES, and
extends the subspace by the corrections. Eigenvectors whose residual is down to
rounding errors are locked. One pass serves all corrections at once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridloom.llm.frames import arrow_schema, arrow_table, quoted, schema_of, stage, summed, tidy
from gridloom.llm.vectors import of_one_length, usable
from gridloom.session import ship_package

INNER_STEPS = 4  # of MINRES for each correction
OUTER_STEPS = 300
EXACT = 1e-14  # a residual down to rounding errors, by root of the length and largest eigenvalue
FLAT = 1e-12  # share of the largest variance under which a component has none
LARGEST = 1 << 52
LIMB = 24
ROWS = 4096
ADDED = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def whole_steps(vector: Column, steps: int = 64, shift: int = 1_000_000) -> Column:
    """Vectors of numbers as vectors of whole numbers: ``steps`` to one, rounded
    down and shifted. Beyond 2**52 steps from 0 a number counts as that."""
    def step(x: Column) -> Column:
        return F.floor(F.greatest(F.least(x.cast("double") * steps, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))) + shift

    return F.transform(vector, step)


def minres(apply: Callable[[np.ndarray], np.ndarray], b: np.ndarray, steps: int) -> np.ndarray:
    """``steps`` steps towards the solutions of as many symmetric systems as ``b``
    has columns; ``apply`` multiplies each column by its own system's matrix."""
    tiny = np.finfo(float).tiny
    x, w, w_before, v_before = (np.zeros_like(b) for _ in range(4))
    beta = np.zeros(b.shape[1])
    eta = np.linalg.norm(b, axis=0)
    v = b / np.maximum(eta, tiny)
    c, c_before, s, s_before = np.ones_like(eta), np.ones_like(eta), np.zeros_like(eta), np.zeros_like(eta)
    for _ in range(steps):
        p = apply(v)
        alpha = (v * p).sum(axis=0)
        p = p - alpha * v - beta * v_before
        following = np.linalg.norm(p, axis=0)
        delta = c * alpha - c_before * s * beta
        rho = np.maximum(np.hypot(delta, following), tiny)
        w, w_before = (v - s_before * beta * w_before - (s * alpha + c_before * c * beta) * w) / rho, w
        c_before, s_before, c, s = c, s, delta / rho, following / rho
        x = x + c * eta * w
        eta = -s * eta
        v_before, v, beta = v, p / np.maximum(following, tiny), following
    return x


def _new_directions(basis: np.ndarray, more: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``more`` adds to the span of ``basis``."""
    more = more / np.maximum(np.linalg.norm(more, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        more = more - basis @ (basis.T @ more)
        u, sizes, _ = np.linalg.svd(more, full_matrices=False)
        more = u[:, sizes > 1e-10 * max(1e-6, sizes[0])] if len(sizes) else u
        more = more[:, :basis.shape[0] - basis.shape[1]]
    return more


def largest_eigenpairs(product: Callable[[np.ndarray], np.ndarray], length: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors of a
    symmetric matrix of ``length`` rows that is only known by its products.

    Raises ArithmeticError if residuals don't reach rounding errors.
    """
    count = min(count, length)
    start = np.random.default_rng(5).normal(size=(length, min(length, count + 8)))
    basis = np.linalg.qr(start)[0]
    image = product(basis)
    for _ in range(OUTER_STEPS):
        inner = basis.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        ritz, theta = basis @ turn[:, :count], values[:count]
        residual = image @ turn[:, :count] - ritz * theta
        open_ = np.linalg.norm(residual, axis=0) > EXACT * np.sqrt(length) * max(abs(values[0]), np.finfo(float).tiny)
        if not open_.any() or basis.shape[1] == length:
            return theta, ritz
        if basis.shape[1] > 4 * count:
            basis, image = basis @ turn[:, :2 * count], image @ turn[:, :2 * count]

        def project(x: np.ndarray) -> np.ndarray:
            return x - ritz @ (ritz.T @ x)

        def corrected(x: np.ndarray) -> np.ndarray:
            x = project(x)
            return project(product(x) - x * theta[open_])

        more = _new_directions(basis, minres(corrected, -project(residual[:, open_]), INNER_STEPS))
        basis, image = np.column_stack([basis, more]), np.column_stack([image, product(more)])
    raise ArithmeticError(f"eigenvectors not found in {OUTER_STEPS} steps")


@dataclass
class Centre:
    """The exact mean of whole-number vectors, as ``near`` + ``rest`` / ``n``."""

    n: int
    near: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, length: int) -> Centre:
        """Task sums are exact integers; they are added up in pieces that float64
        numbers hold exactly."""
        def total(batches):
            sums = np.zeros(length + 1, dtype=np.int64)
            for batch in batches:
                x = np.asarray(batch.column("x").flatten()).reshape(-1, length)
                sums += [*x.sum(axis=0), len(x)]
            return np.concatenate([sums & ((1 << LIMB) - 1), (sums >> LIMB) & ((1 << LIMB) - 1), sums >> 2 * LIMB])

        low, middle, high = summed(rows.select("x"), total, 3 * (length + 1)).reshape(3, -1)
        *sums, n = [int(a) + (int(b) << LIMB) + (int(c) << 2 * LIMB) for a, b, c in zip(low, middle, high)]
        near = [round(s / n) if n else 0 for s in sums]
        return cls(n, np.array(near, np.int64), np.array([s - n * m for s, m in zip(sums, near)], np.int64))

    def parts(self, batches):
        """Whole and centred vectors of a few rows at a time, with those rows."""
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                x = np.asarray(part.column("x").flatten()).reshape(-1, len(self.near)) - self.near
                yield part, x, x - self.rest / self.n

    def deviations(self, x: np.ndarray) -> pa.Array:
        """The sum of (n * x - sum)**2 over each vector, exactly; null where that
        is beyond 64 bits."""
        rough = ((x.astype(float) * self.n - self.rest) ** 2).sum(axis=1)
        with np.errstate(over="ignore"):
            exact = ((x * self.n - self.rest) ** 2).sum(axis=1)
        return pa.array(exact, mask=rough > 2.0 ** 63 * (1 - 1e-9))


def whiten(vectors: DataFrame, components: int = 32, id: str = "vec_id", vector: str = "x") -> DataFrame:
    """Project vectors of whole numbers on the main axes of their covariance, each
    scaled to variance 1.

    Returns one row for each vector and component, numbered from 1 by falling
    variance: ``id``, ``component``; ``n``, vectors in all; ``deviation``, the sum
    of (n * x - sum of all x)**2 over the dimensions, null if it has over 64 bits;
    ``whitened``; ``explained``, the component's share of all variance;
    ``identity_error``, the largest entry by which the covariance of ``whitened``
    differs from the identity. Repeated rows count each. Vectors take no part if
    they are null, hold nulls or are of another length than most. Components
    without variance are left out, so equal vectors, a single one or an empty table
    give an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(quoted(id).alias("id"), quoted(vector).cast("array<long>").alias("x"))
    rows = stage(rows.where(usable(F.col("x"))), "whole-vectors", compression="zstd")
    rows, length = of_one_length(rows, "x")
    fields = StructType([*vectors.select(quoted(id).alias(id)).schema, *schema_of(ADDED)])
    centre = Centre.of(rows, length) if length else None
    if centre is None or centre.n < 2:
        return spark.createDataFrame([], fields)

    def product(w: np.ndarray) -> np.ndarray:
        def total(batches):
            sums = np.zeros(w.shape)
            for _, _, x in centre.parts(batches):
                sums += x.T @ (x @ w)
            return sums.ravel()

        return summed(rows.select("x"), total, w.size).reshape(w.shape) / centre.n

    values, axes = largest_eigenpairs(product, length, components)
    kept = values > FLAT * max(values[0], np.finfo(float).tiny)
    values, axes = values[kept], axes[:, kept] / np.sqrt(values[kept])
    k = len(values)
    if not k:
        return spark.createDataFrame([], fields)

    def covariance(batches):
        sums = np.zeros(k * k + 1)
        for _, _, x in centre.parts(batches):
            z = x @ axes
            sums += [*(z.T @ z).ravel(), (x * x).sum()]
        return sums

    sums = summed(rows.select("x"), covariance, k * k + 1) / centre.n
    error = float(np.abs(sums[:-1].reshape(k, k) - np.eye(k)).max())
    explained = values / sums[-1]

    def project(batches):
        schema = arrow_schema(fields)
        for part, x, centred in centre.parts(batches):
            row = np.repeat(np.arange(len(x)), k)
            yield arrow_table({id: part.column("id").take(pa.array(row)), "component": np.tile(np.arange(1, k + 1), len(x)),
                               "n": np.full(len(row), centre.n), "deviation": centre.deviations(x).take(pa.array(row)),
                               "whitened": (centred @ axes).ravel(), "explained": np.tile(explained, len(x)),
                               "identity_error": np.full(len(row), error)}, schema)

    return rows.mapInArrow(tidy(project), fields)
