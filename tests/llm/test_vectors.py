"""Nearest vectors and whitening against plain NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridloom.llm import neighbours
from gridloom.llm.neighbours import Groups, Hashing, nearest
from gridloom.llm.whitening import largest_eigenpairs, whiten, whole_steps

SCHEMA = "vec_id long, embedding array<float>, key string, rank int, x int"
UNUSABLE = [None, [], [1.0], [float("nan")] * 12, [None, *[1.0] * 11], [float("inf")] * 12]


def clustered(seed: int, count: int, length: int = 12) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(9, length))
    x = centres[rng.integers(9, size=count)] + 0.4 * rng.normal(size=(count, length))
    return (x * rng.uniform(0.5, 2, (count, 1))).astype(np.float32)


def table(spark, vectors, first: int = 0):
    """Vectors with extra columns whose names operators use themselves."""
    rows = [(first + i, None if v is None else [None if y is None else float(y) for y in v], "k", 3, 4) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def plain_nearest(x, ids, query, count):
    scores = x.astype(float) @ x[query].astype(float)
    order = [i for i in np.lexsort((ids, -np.round(scores, 12))) if ids[i] != ids[query]]
    return [(ids[i], scores[i]) for i in order[:count]]


@pytest.mark.parametrize("turns, group", [(1, 1 << 14), (2, 1 << 14), (1, 40)])
def test_nearest_vectors_are_those_of_an_exhaustive_search(spark, monkeypatch, turns, group):
    monkeypatch.setattr(neighbours, "turns_for", lambda count: turns)
    monkeypatch.setattr(neighbours, "GROUP", group)
    monkeypatch.setattr(neighbours, "ASKED", 50 * group)
    x = clustered(turns, 700)
    x[100:350] = x[7]  # A third of all rows are copies.
    vectors = table(spark, [*x, [0.0] * 12, *UNUSABLE])
    rows = nearest(vectors, F.col("vec_id") % 10 == 0, count=6).collect()
    found: dict = {}
    for row in sorted(rows, key=lambda r: r["rank"]):
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    assert set(found) == set(range(0, 700, 10)) and {len(v) for v in found.values()} == {6}
    hits = 0
    for query, got in found.items():
        true = plain_nearest(x, np.arange(700), query, 6)
        hits += len({i for i, _ in got} & {i for i, _ in true})
        assert all(abs(score - x[i].astype(float) @ x[query].astype(float)) < 1e-12 for i, score in got)
        assert got == sorted(got, key=lambda pair: (-pair[1], pair[0]))
        if query == 200:  # Of equal copies, those of the smallest ids.
            best = [i for i, score in true if abs(score - true[0][1]) < 1e-12]
            assert [i for i, _ in got][:len(best)] == best
    assert hits >= 0.9 * 6 * len(found)


def test_nearest_of_few_rows_and_of_none(spark):
    few = table(spark, [[1.0, 0.0], [0.5, 0.5], [-1.0, 0.0]])
    rows = nearest(few, F.col("vec_id") == 0).collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in rows] == [(0, 1, 1, 0.5), (0, 2, 2, -1.0)]
    assert nearest(few, F.lit(None).cast("boolean")).count() == 0
    assert nearest(few.limit(0), F.lit(True)).count() == 0
    repeated = few.union(few)
    assert nearest(repeated, F.col("vec_id") == 0).count() == 2


def test_groups_hold_every_pair_of_row_and_query_once():
    rng = np.random.default_rng(3)
    hashing = Hashing(4, 1)
    cells = {query: rng.integers(hashing.cells // 4, size=300) for query in (False, True)}
    counts = [np.bincount(cells[query], minlength=hashing.cells) * times for query, times in ((False, 3000), (True, 20000))]
    groups = Groups.of(*counts)
    assert groups.row_parts.max() > 1 and groups.query_parts.max() > 1
    hashes = rng.integers(1 << 40, size=300)
    sent = {}
    for query in (False, True):
        for row, cell, group in zip(*groups.deal(np.arange(300), cells[query], hashes, query)):
            sent.setdefault((cell, group), ([], []))[query].append(row)
    pairs = [(a, b) for rows, queries in sent.values() for a in rows for b in queries]
    expected = {(a, b) for a in range(300) for b in range(300) if cells[False][a] == cells[True][b]}
    assert len(pairs) == len(expected) and set(pairs) == expected


@pytest.mark.parametrize("length, count", [(1, 3), (40, 32), (260, 12)])
def test_eigenpairs_need_only_products(length, count):
    x = np.random.default_rng(length).normal(size=(length, 3 * length))
    matrix = x @ x.T
    values, axes = largest_eigenpairs(lambda w: matrix @ w, length, count)
    true, vectors = np.linalg.eigh(matrix)
    count = min(length, count)
    assert np.allclose(values, true[::-1][:count], rtol=1e-12)
    assert np.allclose(np.abs((vectors[:, ::-1][:, :count] * axes).sum(axis=0)), 1, atol=1e-10)


def test_whitening_equals_the_full_eigendecomposition(spark):
    x = clustered(5, 400)
    x[300:] = x[3]
    vectors = table(spark, [*x, *UNUSABLE[:3]]).drop("x").withColumn("x", whole_steps(F.col("embedding")))
    rows = whiten(vectors, components=5).collect()
    whole = np.floor(64 * x.astype(float)).astype(np.int64) + 1_000_000
    sums = whole.sum(axis=0)
    centred = whole - sums / 400
    values, axes = np.linalg.eigh(centred.T @ centred / 400)
    values, axes = values[::-1], axes[:, ::-1]
    true = centred @ axes[:, :5] / np.sqrt(values[:5])
    found = np.zeros((400, 5))
    for r in rows:
        found[r.vec_id, r.component - 1] = r.whitened
        assert r.n == 400 and r.deviation == int(((400 * whole[r.vec_id] - sums) ** 2).sum())
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-12 and r.identity_error < 1e-10
    assert len(rows) == 2000 and np.allclose(np.abs(found), np.abs(true), atol=1e-8)
    assert np.allclose(found.T @ found / 400, np.eye(5), atol=1e-10)


def test_whitening_without_variance(spark):
    vectors = spark.createDataFrame([(i, [5, i % 2, 5]) for i in range(8)], "vec_id long, x array<long>")
    assert {(r.component, round(abs(r.whitened), 9), round(r.explained, 9)) for r in whiten(vectors).collect()} == {(1, 1.0, 1.0)}
    assert whiten(vectors.where("vec_id % 2 = 0")).count() == 0
    assert whiten(vectors.where("vec_id = 1")).count() == 0
    assert whiten(vectors.limit(0)).count() == 0
    huge = spark.createDataFrame([(1, [2 ** 40]), (2, [-2 ** 40]), (3, [0])], "vec_id long, x array<long>")
    assert {r.vec_id: r.deviation for r in whiten(huge).collect()} == {1: None, 2: None, 3: 0}
