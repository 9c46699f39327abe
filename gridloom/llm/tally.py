"""Count 64-bit keys over a whole corpus and hand the totals back to the texts.

Texts are dealt into blocks of bounded size. Each block sends its distinct keys,
sorted, to buckets that own equal ranges of the key space; a bucket sums each key
over all blocks and returns the totals in the order received. So a row of either
shuffle carries many keys as one packed array, a key that every text holds costs
one entry per block, and no key or text meets another in one task beyond the size
of a block or bucket.

A block makes a row for each bucket that it has keys of, all at once. With more
buckets rows get smaller, but there are never more of them than keys, so that a
block's cost has a limit however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.llm.frames import arrow_schema, arrow_table, free_memory, schema_of
from gridloom.llm.words import flat
from gridloom.session import ship_package

BLOCK_BYTES = 8 << 20
BUCKET_KEYS = 1 << 20
LEAST = 16
SENT = "kind int, bucket long, block long, widths long, keys binary, counts binary, checks binary"
TOTALS = "kind int, bucket long, block long, widths long, totals binary, distinct long"
DISTINCT = -1  # the block to which buckets report how many keys they counted


def pack(values: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Integers of 0 or more as one binary value for each stretch between ``cuts``,
    none of them empty, with as many bytes for each as the stretch's largest needs;
    returns those widths too."""
    values, sizes = values.astype("<u8"), np.diff(cuts)
    largest = np.maximum.reduceat(values, cuts[:-1]) if len(sizes) else values
    widths = 1 + sum((largest >= np.uint64(1 << 8 * k)).astype(np.int64) for k in range(1, 8))
    used = np.arange(8) < np.repeat(widths, sizes)[:, None]
    offsets = np.concatenate([[0], np.cumsum(sizes * widths)]).astype(np.int32)
    return widths, pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(values.view(np.uint8).reshape(-1, 8)[used])])


def unpack(column: pa.ChunkedArray, widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All integers of packed rows as uint64, and each row's first one (n + 1 entries)."""
    data, at = flat(column)
    first = np.concatenate([[0], np.cumsum(np.diff(at) // widths)]).astype(np.int64)
    row_widths, out = np.repeat(widths, np.diff(first)), np.zeros((first[-1], 8), dtype=np.uint8)
    starts = np.repeat(at[:-1] - first[:-1] * widths, np.diff(first)) + np.arange(first[-1]) * row_widths
    for k in range(int(widths.max()) if len(widths) else 0):
        wide = row_widths > k
        if wide.all():
            out[:, k] = data[starts + k]
        else:
            out[wide, k] = data[starts[wide] + k]
    return out.view("<u8").ravel(), first


def into_blocks(frame: DataFrame, text: str = "text") -> tuple[DataFrame, int]:
    """Add a ``block`` column that deals rows into blocks of about BLOCK_BYTES
    of text by a hash of the whole row; returns also the number of buckets."""
    size = frame.agg(F.sum(F.octet_length(text) + 1)).first()[0] or 0
    blocks = max(LEAST, ceil(size / BLOCK_BYTES))
    buckets = max(LEAST, ceil(size / 5 / BUCKET_KEYS))
    return frame.withColumn("block", F.pmod(F.xxhash64(*frame.columns), F.lit(blocks))), buckets


def send(keys_of: Callable, buckets: int) -> Callable[[pa.Table], pa.Table]:
    """A function that deals the keys of one block to ``buckets`` buckets."""
    span = np.uint64(min(2**64 - 1, (2**64 - 1) // buckets + 1))

    def sent(table: pa.Table) -> pa.Table:
        schema = arrow_schema(schema_of(SENT))
        block, made = table.column("block")[0].as_py(), []
        for kind, (keys, counts, checks) in enumerate(keys_of(table)):
            bucket = keys // span
            first = np.flatnonzero(np.diff(bucket, prepend=np.uint64(2**64 - 1)))
            if not len(first):
                continue
            cuts = np.append(first, len(keys))
            steps = np.diff(keys, prepend=np.uint64(0))
            steps[first] = keys[first] - bucket[first] * span
            packed = [pack(values, cuts) for values in (steps, counts)]
            n = len(first)
            made.append(arrow_table({
                "kind": np.full(n, kind), "bucket": bucket[first].astype(np.int64), "block": np.full(n, block),
                "widths": 16 * packed[1][0] + packed[0][0], "keys": packed[0][1], "counts": packed[1][1],
                "checks": pa.nulls(n, pa.binary()) if checks is None else pack_pairs(checks, cuts)}, schema))
        return pa.Table.from_batches(made, schema)

    return sent


def pack_pairs(checks: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """16-bit numbers as one binary value for each stretch between ``cuts``."""
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer((cuts * 2).astype(np.int32)), pa.py_buffer(checks.astype("<u2"))])


def totals_in_bucket(table: pa.Table) -> pa.Table:
    """Sum the counts of each key over all blocks and return the totals to them."""
    schema = arrow_schema(schema_of(TOTALS))
    kind, bucket = table.column("kind")[0].as_py(), table.column("bucket")[0].as_py()
    widths = np.asarray(table.column("widths"))
    steps, first = unpack(table.column("keys"), widths % 16)
    counts, _ = unpack(table.column("counts"), widths // 16)
    keys = np.cumsum(steps, dtype=np.uint64)
    keys -= np.repeat(np.concatenate([[np.uint64(0)], keys])[first[:-1]], np.diff(first))
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    if table.column("checks").null_count == 0:
        checks = flat(table.column("checks"))[0].view("<u2")
        if (~new[1:] & (np.diff(checks[order].astype(np.int32)) != 0)).any():
            order = np.lexsort((checks, keys))
        new[1:] |= np.diff(checks[order].astype(np.int32)) != 0
    sums = np.add.reduceat(counts[order], np.flatnonzero(new))
    totals = np.empty(len(keys), dtype=np.uint64)
    totals[order] = sums[np.cumsum(new) - 1]
    widths, packed = pack(totals, first)
    n = len(first)
    rows = {"kind": np.full(n, kind), "bucket": np.full(n, bucket), "block": pa.concat_arrays([table.column("block").combine_chunks(), pa.array([DISTINCT])]),
            "widths": np.append(widths, 1), "totals": pa.concat_arrays([packed, pa.nulls(1, pa.binary())]),
            "distinct": pa.concat_arrays([pa.nulls(n - 1, pa.int64()), pa.array([int((sums > 0).sum())])])}
    return pa.Table.from_batches([arrow_table(rows, schema)], schema)


def totals_of(table: pa.Table, kind: int) -> np.ndarray:
    """The totals of a block's keys of one kind, in the order of its keys."""
    table = table.filter(pa.array(np.asarray(table.column("kind")) == kind)).sort_by("bucket")
    return unpack(table.column("totals"), np.asarray(table.column("widths")))[0].astype(np.int64)


def with_totals(blocks: DataFrame, buckets: int,
                keys_of: Callable[[pa.Table], list[tuple[np.ndarray, np.ndarray, np.ndarray | None]]],
                finish: Callable[[pa.Table, pa.Table], pa.Table], fields) -> DataFrame:
    """Count keys over all blocks, then call ``finish(rows, totals)`` per block.

    ``keys_of`` returns for each kind of key the block's distinct keys, sorted,
    their counts, and 16 more bits to tell equal keys apart, or None. ``finish``
    also runs once on the block DISTINCT, which has no rows but the numbers of
    distinct keys with a positive total.
    """
    ship_package(blocks.sparkSession)
    sent = send(keys_of, buckets)

    def sent_keys(rows: pa.Table) -> pa.Table:
        free_memory()
        return sent(rows)

    def bucket_totals(keys: pa.Table) -> pa.Table:
        free_memory()
        return totals_in_bucket(keys)

    def finished(rows: pa.Table, totals: pa.Table) -> pa.Table:
        free_memory()
        return finish(rows, totals)

    keys = blocks.groupBy("block").applyInArrow(sent_keys, SENT)
    totals = keys.groupBy("kind", "bucket").applyInArrow(bucket_totals, TOTALS)
    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(finished, fields)
