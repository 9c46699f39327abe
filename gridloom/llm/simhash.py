"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A text's fingerprint has a bit set where more than half of its word shingles'
hashes have it set, so near copies differ in few bits. Fingerprints within
``distance`` bits are linked and linked documents form groups. The search splits
the 64 bits into segments: two fingerprints within the distance must agree up to
a small radius in at least one of them, so every fingerprint looks up all values
within that radius of its segments, and each match is checked in full.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.llm.frames import add_columns, quoted, stage
from gridloom.llm.graph import components
from gridloom.session import ship_package

SEED = 42
LIST = 256  # fingerprints compared with a lookup at a time


def fingerprint(text: bytes, words: int) -> int:
    """The fingerprint of one text, as a signed 64-bit integer; zero without words."""
    split = text.lower().split()
    if not split:
        return 0
    joined = b" ".join(split)
    ends = np.cumsum([len(word) + 1 for word in split])
    starts = [0, *ends[:-1].tolist()]
    n = max(1, len(split) - words + 1)
    ends = (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends)], dtype=np.uint64)
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 4096):
        bits = np.unpackbits(hashes[at:at + 4096].astype(">u8").view(np.uint8)).reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > n).view(">i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", words: int = 4) -> DataFrame:
    """Add the column ``fingerprint`` (long) of each text's ``words``-word
    shingles, repeats included, with A-Z in lower case."""
    def compute(batch):
        return {"fingerprint": [fingerprint((x or "").encode(), words) for x in batch.column("text_").to_pylist()]}

    return add_columns(docs, text, "fingerprint long", compute)


def segments_for(count: int) -> int:
    """Segments so that a segment's values outnumber the fingerprints, if two
    segments or more can do it: fewer, longer segments mean more lookups but
    fewer chance matches. Any number finds the same links."""
    return 3 if count < 1 << 26 else 2


def _plan(distance: int, segments: int) -> list[tuple[int, int, int]]:
    """(first bit, bits, radius) of each segment. If two fingerprints differ in
    more than its radius in every segment, they differ in more than ``distance``."""
    radius, more = divmod(distance, segments)
    edges = [64 * i // segments for i in range(segments + 1)]
    plan = [(a, b - a, radius if i <= more else radius - 1) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
    return [(first, bits, r) for first, bits, r in plan if r >= 0]


def _segment(value: Column, first: int, bits: int) -> Column:
    return F.shiftrightunsigned(value, first).bitwiseAND(F.lit((1 << bits) - 1))


def _neighbour_runs(prints: DataFrame, distance: int) -> DataFrame:
    """Cheap links: in three orders of the bits, sort all fingerprints; where
    neighbours in the order follow each other within the distance, link each to
    the first of its run. That joins nothing that the neighbours do not join."""
    turned = prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(turn).alias("turn"), F.shiftleft("fingerprint", turn).bitwiseOR(
            F.shiftrightunsigned("fingerprint", 64 - turn) if turn else F.lit(0).cast("long")).alias("value"))
        for turn in (0, 21, 43)])).alias("x")).select("x.turn", "x.value", "fingerprint")
    ordered = turned.repartitionByRange("turn", "value").sortWithinPartitions("turn", "value")

    def link(batches):
        for batch in batches:
            x = np.asarray(batch.column("fingerprint")).view(np.uint64)
            turn = np.asarray(batch.column("turn"))
            near = np.zeros(len(x), dtype=bool)
            near[1:] = (np.bitwise_count(x[1:] ^ x[:-1]) <= distance) & (turn[1:] == turn[:-1])
            head = np.maximum.accumulate(np.where(near, 0, np.arange(len(x))))
            yield pa.RecordBatch.from_arrays([pa.array(x[near].view(np.int64)), pa.array(x[head[near]].view(np.int64))], names=["a", "b"])

    return ordered.mapInArrow(link, "a long, b long")


def near_links(prints: DataFrame, distance: int, segments: int) -> DataFrame:
    """Links between labelled fingerprints (``fingerprint``, ``label``) within
    ``distance`` bits whose labels differ, as pairs of labels."""
    plan = _plan(distance, segments)
    value = F.col("fingerprint")
    looked_up, stored = [], []
    for i, (first, bits, radius) in enumerate(plan):
        own = _segment(value, first, bits)
        stored.append(F.struct(F.lit(i).alias("segment"), own.alias("value")))
        masks = [sum(1 << bit for bit in flips) for r in range(radius + 1) for flips in combinations(range(bits), r)]
        looked_up += [F.struct(F.lit(i).alias("segment"), own.bitwiseXOR(F.lit(mask)).alias("value")) for mask in masks]

    def table(entries, name, label):
        return prints.select(F.explode(F.array(*entries)).alias("x"), value.alias(name), F.col("label").alias(label)).select("x.*", name, label)

    # The stored fingerprints of a value and label stand together in short lists: a
    # large group that meets itself is passed over list by list, not pair by pair.
    place = F.row_number().over(Window.partitionBy("segment", "value", "b").orderBy("other"))
    lists = (table(stored, "other", "b").withColumn("part", F.floor((place - 1) / LIST))
             .groupBy("segment", "value", "b", "part").agg(F.collect_list("other").alias("others")))
    # Each pair is met from both ends; the smaller fingerprint's lookups suffice.
    near = F.exists("others", lambda x: (F.col("one") < x) & (F.bit_count(F.col("one").bitwiseXOR(x)) <= distance))
    found = table(looked_up, "one", "a").alias("l").join(
        lists.alias("r"), (F.col("l.segment") == F.col("r.segment")) & (F.col("l.value") == F.col("r.value")) & (F.col("a") != F.col("b")) & near)
    return found.select("a", "b")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 4,
                    distance: int = 4, segments: int | None = None) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``id``, ``fingerprint`` (long) and ``component_id``, the smallest id
    of the group, for each row. Texts without a word have fingerprint zero and
    group like any others. A null id is never a group's smallest unless all are
    null. Copies share a fingerprint and take part in the search once; dense
    clouds of near copies are joined by a sort first, so that the search only
    returns links between what is still apart.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = stage(fingerprints(docs.select(quoted(id).alias("id"), quoted(text).alias("text")), "text", words)
                 .select("id", "fingerprint"), "fingerprints")
    prints = stage(rows.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct-fingerprints")
    roots = components(_neighbour_runs(prints, distance)).withColumnRenamed("node", "fingerprint")
    labelled = prints.join(roots, "fingerprint", "left").select("fingerprint", F.coalesce("root", "fingerprint").alias("label"))
    apart = components(near_links(labelled, distance, segments or segments_for(prints.count())))
    grouped = (labelled.join(apart.withColumnRenamed("node", "label").withColumnRenamed("root", "final"), "label", "left")
               .select("fingerprint", F.coalesce("final", "label").alias("group")))
    grouped = stage(prints.join(grouped, "fingerprint").select("fingerprint", "least", "group"), "fingerprint-groups")
    least = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    return (rows.join(grouped.join(least, "group").select("fingerprint", "component_id"), "fingerprint")
            .select(F.col("id").alias(id), "fingerprint", "component_id"))
