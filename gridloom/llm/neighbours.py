"""Nearest vectors by inner product, with cross-polytope hashing.

A pseudo-rotation, three rounds of random signs and a fast Hadamard transform,
turns every vector; the signed axis nearest to the result is its cell. Each of a
few tables turns the vectors in its own way. A query looks into those cells of all
tables whose axes lie nearest to it (multiprobe), and what they hold is ranked by
exact inner products.

How many cells a query needs for a given share of its true neighbours depends on
the data. It is measured: the exact neighbours of up to ``SAMPLE`` queries are
searched in all rows, and the number of cells follows from where these lie. In
the worst case that is every cell, and the search is exhaustive.

Cells are dealt into groups of bounded size by counting them first. A crowded cell
is split, and so are the queries that ask for it. Copies of a vector are searched
for, and looked up, once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.llm.frames import quoted, stage, summed, tidy
from gridloom.llm.vectors import matrix, of_one_length, usable
from gridloom.session import ship_package

TABLES = 2
SAMPLE = 256
SHARE = 0.95  # of the sample's true neighbours that the searched cells hold
GROUP = 1 << 14  # vectors in a group, or twice as many
ASKED = 1 << 17  # cells that the queries of a group look into, or twice as many
BLOCK = 1 << 22  # inner products held at a time


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Hadamard transform of every row; its length is a power of two."""
    width = 1
    while width < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, width)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(x.shape)
        width *= 2
    return x


@dataclass
class Hashing:
    """Assigns vectors of ``length`` numbers to cells: in each table, the nearest
    signed axes under ``turns`` pseudo-rotations. One rotation gives 4 to 8 times
    ``length`` cells, two give the square of that."""

    length: int
    turns: int
    tables: int = TABLES

    def __post_init__(self):
        self.axes = 2 << (self.length - 1).bit_length()
        self.in_table = (2 * self.axes) ** self.turns
        self.cells = self.tables * self.in_table
        self.signs = np.random.default_rng(11).choice([-1.0, 1.0], (self.tables, self.turns, 3, self.axes))

    def turned(self, x: np.ndarray, table: int, turn: int) -> np.ndarray:
        x = np.pad(x, ((0, 0), (0, self.axes - self.length)))
        for signs in self.signs[table, turn]:
            x = hadamard(x * signs)
        return x

    def cells_of(self, x: np.ndarray) -> np.ndarray:
        """The cell of every vector in each table, numbered over all tables."""
        out = np.zeros((len(x), self.tables), dtype=np.int64)
        for table in range(self.tables):
            for turn in range(self.turns):
                y = self.turned(x, table, turn)
                axis = np.abs(y).argmax(axis=1)
                out[:, table] = out[:, table] * 2 * self.axes + 2 * axis + (y[np.arange(len(y)), axis] < 0)
            out[:, table] += table * self.in_table
        return out

    def closeness(self, x: np.ndarray) -> np.ndarray:
        """How near each vector lies to the axes of every cell."""
        out = []
        for table in range(self.tables):
            sums = np.zeros((len(x), 1))
            for turn in range(self.turns):
                y = self.turned(x, table, turn)
                signed = np.stack([y, -y], axis=2).reshape(len(x), -1)
                sums = (sums[:, :, None] + signed[:, None]).reshape(len(x), -1)
            out.append(sums)
        return np.concatenate(out, axis=1)

    def nearest(self, x: np.ndarray, probes: int) -> np.ndarray:
        """The ``probes`` cells nearest to each vector, in any order."""
        if probes >= self.cells:
            return np.tile(np.arange(self.cells), (len(x), 1))
        out = np.empty((len(x), probes), dtype=np.int64)
        step = max(1, BLOCK // self.cells)
        for at in range(0, len(x), step):
            out[at:at + step] = np.argpartition(-self.closeness(x[at:at + step]), probes - 1, axis=1)[:, :probes]
        return out


def turns_for(count: int) -> int:
    """Rotations of each table: a second one once cells would hold very many
    vectors. Any number finds the same share of neighbours."""
    return 1 if count < 1 << 23 else 2


def best(row: np.ndarray, score: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` highest scores of every row, highest first."""
    order = np.lexsort((-score, row))
    row = row[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return order[rank < count]


def probes_needed(vectors: DataFrame, hashing: Hashing, count: int) -> int:
    """The number of cells in which a query finds SHARE of its ``count`` nearest
    vectors, measured on up to SAMPLE queries and all vectors."""
    chosen = vectors.where("asked").orderBy(F.xxhash64("key"), "key").limit(SAMPLE).select("key", "vector").collect()
    if not chosen:
        return 1
    keys = {bytes(row["key"]): i for i, row in enumerate(chosen)}
    queries = np.array([row["vector"] for row in chosen], np.float64)

    def search(batches):
        found = [np.zeros(0, np.int64), np.zeros(0), np.zeros((0, hashing.tables), np.int64)]
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.slice(at, 4096)
                x = matrix(part.column("vector"), hashing.length)
                scores = queries @ x.T
                for i, key in enumerate(part.column("key").to_pylist()):
                    if key in keys:
                        scores[keys[key], i] = -np.inf
                top = np.argpartition(-scores, min(count, len(x)) - 1, axis=1)[:, :count]
                row = np.repeat(np.arange(len(queries)), top.shape[1])
                new = (row, np.take_along_axis(scores, top, 1).ravel(), hashing.cells_of(x)[top.ravel()])
                found = [np.concatenate(pair) for pair in zip(found, new)]
                kept = best(found[0], found[1], count)
                found = [values[kept] for values in found]
        real = found[1] > -np.inf
        yield pa.RecordBatch.from_arrays([pa.array(found[0][real]), pa.array(found[1][real]),
                                          pa.array(list(found[2][real]), pa.list_(pa.int64()))], names=["query", "score", "cells"])

    found = vectors.select("key", "vector").mapInArrow(tidy(search), "query long, score double, cells array<long>")
    order = Window.partitionBy("query").orderBy(F.desc("score"))
    true = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query", "cells").collect()
    by_query: dict[int, list] = {}
    for row in true:
        by_query.setdefault(row["query"], []).append(row["cells"])
    ranks = []
    for query, cells in by_query.items():
        near = hashing.closeness(queries[query:query + 1])[0]
        ranks.append(len(near) - np.searchsorted(np.sort(near), near[np.array(cells)].max(axis=1)))
    return int(np.ceil(np.quantile(np.concatenate(ranks), SHARE))) if ranks else 1


@dataclass
class Groups:
    """Which groups the vectors and the queries of each cell go to."""

    first: np.ndarray
    row_parts: np.ndarray
    query_parts: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, asked: np.ndarray) -> Groups:
        """Small cells share a group. A cell with more rows or queries than a group
        takes has one group for each pair of their parts. No group is made for
        cells without rows or without queries."""
        row_parts, query_parts = (np.ceil(x / most).astype(np.int64) for x, most in ((rows, GROUP), (asked, ASKED)))
        parts = row_parts * query_parts
        load = np.where(parts == 1, np.maximum(rows / GROUP, asked / ASKED), 0)
        shared = np.cumsum(load).astype(np.int64)
        own = np.where(parts > 1, parts, 0)
        first = np.where(parts > 1, shared[-1] + 1 + np.cumsum(own) - own, shared)
        return cls(first, np.where(parts, row_parts, 0), np.where(parts, query_parts, 0))

    def deal(self, row: np.ndarray, cell: np.ndarray, hashes: np.ndarray, query: bool) -> tuple[np.ndarray, ...]:
        """(row, cell, group) of every copy to send for rows in, or asking for, cells."""
        own, other = (self.query_parts, self.row_parts) if query else (self.row_parts, self.query_parts)
        live = own[cell] > 0
        row, cell = row[live], cell[live]
        part = hashes[row] % own[cell]
        times = other[cell]
        each = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        row, cell, part = (np.repeat(x, times) for x in (row, cell, part))
        one, two = (each, part) if query else (part, each)
        return row, cell, self.first[cell] + one * self.query_parts[cell] + two


def _dealt(vectors: DataFrame, hashing: Hashing, probes: int, groups: Groups) -> DataFrame:
    """Every vector, and every query, once for each group that needs it, with the
    cells it lies in or asks for there."""
    shared = vectors.sparkSession.sparkContext.broadcast(groups)

    def deal(batches):
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                x = matrix(part.column("vector"), hashing.length)
                hashes = np.asarray(part.column("hash")).view(np.uint64) >> np.uint64(1)
                hashes = hashes.astype(np.int64)
                asked = np.flatnonzero(part.column("asked").to_numpy(zero_copy_only=False))
                for query, row, cells in ((False, np.arange(len(x)), hashing.cells_of(x)), (True, asked, hashing.nearest(x[asked], probes))):
                    row, cell, group = shared.value.deal(np.repeat(row, cells.shape[1]), cells.ravel(), hashes, query)
                    order = np.lexsort((cell, group, row))
                    row, cell, group = row[order], cell[order], group[order]
                    new = np.ones(len(row), dtype=bool)
                    new[1:] = (row[1:] != row[:-1]) | (group[1:] != group[:-1])
                    starts = np.flatnonzero(new)
                    taken = pa.array(row[starts])
                    lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(row)), pa.int32()), pa.array(cell))
                    ids = part.column("ids").take(taken)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(group[starts]), pa.array(np.full(len(starts), query)), lists, part.column("key").take(taken),
                         pa.nulls(len(ids), ids.type) if query else ids, part.column("vector").take(taken)],
                        names=["group", "query", "cells", "key", "ids", "vector"])

    kind, ids = vectors.schema["vector"].dataType.simpleString(), vectors.schema["ids"].dataType.simpleString()
    return (vectors.select("key", F.xxhash64(F.lit("part"), "key").alias("hash"), "ids", "asked", "vector")
            .mapInArrow(tidy(deal), f"group long, query boolean, cells array<long>, key binary, ids {ids}, vector {kind}"))


def _search(length: int, count: int):
    """For one group: the ``count`` best vectors for each query among those in the
    cells that it asks for."""
    def search(table: pa.Table) -> pa.Table:
        asking = table.column("query").to_numpy().astype(bool)
        rows, queries = (table.filter(pa.array(mask)).combine_chunks() for mask in (~asking, asking))
        x, q = (matrix(part.column("vector").combine_chunks(), length) for part in (rows, queries))
        in_cells, asked = rows.column("cells").combine_chunks(), queries.column("cells").combine_chunks()
        held = [np.repeat(np.arange(len(c)), np.diff(c.offsets)) for c in (in_cells, asked)]
        cells = [np.asarray(c.flatten()) for c in (in_cells, asked)]
        orders = [np.argsort(c, kind="stable") for c in cells]
        held, cells = [h[o] for h, o in zip(held, orders)], [c[o] for c, o in zip(cells, orders)]
        found = [[np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0, np.int64)]]
        for cell in np.intersect1d(*cells):
            here, who = (h[slice(*np.searchsorted(c, [cell, cell + 1]))] for h, c in zip(held, cells))
            step = max(1, BLOCK // len(here))
            for at in range(0, len(who), step):
                part = who[at:at + step]
                scores = q[part] @ x[here].T
                top = np.argpartition(-scores, min(count, len(here)) - 1, axis=1)[:, :count]
                for values, new in zip(found, (np.repeat(part, top.shape[1]), np.take_along_axis(scores, top, 1).ravel(), here[top.ravel()])):
                    values.append(new)
        who, score, which = (np.concatenate(values) for values in found)
        # A vector may lie in several of the cells, from several tables.
        _, once = np.unique(who * len(x) + which, return_index=True)
        kept = once[best(who[once], score[once], count)]
        who, which = who[kept], which[kept]
        # Summed the same way for every pair, whatever the blocks above.
        score = np.concatenate([(q[who[at:at + GROUP]] * x[which[at:at + GROUP]]).sum(axis=1) for at in range(0, max(1, len(who)), GROUP)])
        return pa.table({"key": queries.column("key").take(pa.array(who)), "ids": rows.column("ids").take(pa.array(which)), "score": pa.array(score)})

    return search


def nearest(vectors: DataFrame, queries: Column, count: int = 20, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``count`` rows with the greatest inner product for each row where
    ``queries`` holds, apart from the row itself.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``, greatest first
    and ties by the smaller id; all rows if there are fewer. About SHARE of the
    true neighbours are found, whatever the vectors are like. Rows take no part if
    their id is null or their vector is null, zero or of another length than most,
    or holds null or non-finite numbers. Rows of one id are never each other's
    neighbours; equal ones count once. An empty table gives an empty result.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(quoted(id).alias("id"), quoted(vector).alias("vector"), F.coalesce(queries, F.lit(False)).alias("asked"))
    rows, length = of_one_length(rows.where(F.col("id").isNotNull() & usable(F.col("vector"), zero=False)), "vector")
    hashes = [F.lpad(F.hex(F.xxhash64(F.lit(seed), "vector")), 16, "0") for seed in (1, 2)]
    rows = rows.withColumn("key", F.unhex(F.concat(*hashes)))
    # Of the copies of a vector, those of the smallest ids can be neighbours.
    smallest = Window.partitionBy("key", "asked").orderBy("id")
    few = rows.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= count + 1)
    distinct = few.groupBy("key").agg(F.first("vector").alias("vector"), F.bool_or("asked").alias("asked"),
                                      F.slice(F.array_sort(F.collect_set("id")), 1, count + 1).alias("ids"))
    distinct = stage(distinct, "distinct-vectors")
    hashing = Hashing(max(1, length), turns_for(distinct.count()))
    probes = probes_needed(distinct, hashing, count)

    def cell_sizes(batches):
        sums = np.zeros((2, hashing.cells))
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.slice(at, 4096)
                x = matrix(part.column("vector"), hashing.length)
                asked = part.column("asked").to_numpy(zero_copy_only=False)
                sums += [np.bincount(cells.ravel(), minlength=hashing.cells) for cells in (hashing.cells_of(x), hashing.nearest(x[asked], probes))]
        return sums.ravel()

    groups = Groups.of(*summed(distinct.select("vector", "asked"), cell_sizes, 2 * hashing.cells).reshape(2, -1))
    ids = distinct.schema["ids"].dataType.simpleString()
    found = (_dealt(distinct, hashing, probes, groups).groupBy("group")
             .applyInArrow(_search(hashing.length, count + 1), f"key binary, ids {ids}, score double"))
    # At most count + 1 vectors from each group that a query was sent to.
    ranked = found.groupBy("key").agg(F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("far"), "ids"))).alias("found"))
    each = F.flatten(F.transform("found", lambda x: F.transform(x["ids"], lambda i: F.struct(x["far"].alias("far"), i.alias("id")))))
    ranked = ranked.select("key", F.slice(F.array_sort(F.array_distinct(each)), 1, count + 1).alias("found"))
    answers = rows.where("asked").select("id", "key").distinct().join(ranked, "key")
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("id")), 1, count)
    return (answers.select(F.col("id").alias("query_id"), F.posexplode(others).alias("rank", "x"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("x.id").alias(id), (-F.col("x.far")).alias("score")))
