"""Deal rows into shards on a consistent-hash ring with bounded loads.

Shards own many points of a ring (virtual nodes), rows hash to the ring and go
to the next point clockwise. A shard takes no more than its load; rows beyond it
continue clockwise to the next shard with room. With loads that add up to exactly
the number of rows, all shards end full: their row counts differ by one at most,
and when a shard is added most rows stay where they were.

The ring is cut into ``CELLS`` equal cells. Only their row counts, of fixed
number, reach the driver, which fills the shards cell by cell; each row then
finds its shard by its cell and its rank in it.
"""

from __future__ import annotations

import hashlib
import json
from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.llm.frames import quoted

CELLS = 1 << 13
POINTS = 64  # of each shard on the ring


def ring(shards: int) -> list[tuple[int, int]]:
    """(cell, shard) of all virtual nodes, clockwise. A shard's points don't
    depend on how many shards there are."""
    def cell(shard: int, point: int) -> int:
        return int.from_bytes(hashlib.blake2b(f"{shard}/{point}".encode(), digest_size=8).digest()) % CELLS

    return sorted((cell(shard, point), shard) for shard in range(shards) for point in range(POINTS))


def fill(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int]]:
    """Assign the rows of each cell to shards, given the cells' row counts.

    Returns (cell, first rank, shard, first slot): from that rank on, the cell's
    rows take the shard's slots in order.
    """
    nodes = ring(shards)
    places = [cell for cell, _ in nodes]
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used, out, waiting = [0] * shards, [], []

    def put(cell: int, rank: int, count: int, node: int) -> int:
        """Place rows at a node; returns how many found room."""
        shard = nodes[node % len(nodes)][1]
        taken = min(count, room[shard] - used[shard])
        if taken:
            out.append((cell, rank, shard, used[shard]))
            used[shard] += taken
        return taken

    # Every shard takes the rows of its own arcs first, then what overflows.
    for cell in sorted(counts):
        node = bisect_left(places, cell)
        taken = put(cell, 0, counts[cell], node)
        if taken < counts[cell]:
            waiting.append((cell, taken, counts[cell] - taken, node))
    for cell, rank, count, node in waiting:
        while count:
            node += 1
            taken = put(cell, rank, count, node)
            rank, count = rank + taken, count - taken
    return out


def assign_shards(docs: DataFrame, shards: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Give every row a shard from 0 to ``shards`` - 1 and a slot in it.

    Returns ``id``, ``size`` (UTF-8 bytes of the text, plus 1), ``text_crc32``,
    ``shard`` and ``slot``, which counts from 0 without gaps. A null text counts
    as empty; rows with a null id are dealt by their text; repeated rows are rows
    like any other. An empty table gives an empty result.
    """
    content = F.coalesce(quoted(text).cast("string"), F.lit(""))
    rows = docs.select(quoted(id).alias("id"), (F.octet_length(content) + 1).cast("long").alias("size"),
                       F.crc32(content.cast("binary")).alias("text_crc32"))
    key = F.when(F.col("id").isNull(), F.xxhash64(F.lit("text"), "text_crc32", "size")).otherwise(F.xxhash64("id"))
    rows = rows.withColumn("point", key).withColumn("cell", F.pmod("point", F.lit(CELLS)).cast("int"))
    counts = {row["cell"]: row["count"] for row in rows.groupBy("cell").count().collect()}
    spec = "array<struct<cell:int,since:long,shard:int,slot:long>>"
    stretches = json.dumps([dict(zip(("cell", "since", "shard", "slot"), x)) for x in fill(counts, shards)])
    placed = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(stretches), spec)))
    placed = placed.withColumn("until", F.lead("since", 1, 2**62).over(Window.partitionBy("cell").orderBy("since")))
    order = Window.partitionBy("cell").orderBy("point", "id", "text_crc32", "size")
    ranked = rows.withColumn("rank", F.row_number().over(order) - 1)
    # At most CELLS + shards * POINTS stretches, whatever the number of rows.
    return (ranked.join(F.broadcast(placed), "cell").where("rank >= since and rank < until")
            .select(F.col("id").alias(id), "size", "text_crc32", "shard", (F.col("slot") + F.col("rank") - F.col("since")).alias("slot")))
