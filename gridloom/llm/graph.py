"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from gridloom.llm.frames import stage


def _towards_least(links: DataFrame, keep_self: bool) -> DataFrame:
    """Point every neighbour ``b`` of ``a`` at the least node among a's
    neighbours and ``a`` itself."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = links.join(least, "a").where(F.col("b") > F.col("a") if not keep_self else F.col("b") != F.col("least"))
    moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.where("a != least").select("a", F.col("least").alias("b"))) if keep_self else moved


def _digest(links: DataFrame) -> Row:
    """A number of links and a checksum that tell one set of links from another."""
    return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the least node of its component.

    ``links`` has columns ``a`` and ``b`` (long), in any order and repetition;
    the result has ``node`` and ``root`` for each node of a link between two
    different nodes. Alternates between linking each node's larger neighbours
    and its smaller ones to its least neighbour until nothing changes, which
    takes about as many steps as the logarithm of the longest path. The number
    of links never grows. Each step is written to the shared folder.
    """
    links = stage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = _digest(links)
    while True:
        both = links.union(links.select("b", "a"))
        larger = _towards_least(both, keep_self=False)
        links = stage(_towards_least(larger, keep_self=True).distinct(), "links")
        now = _digest(links)
        if now == before:
            roots = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
        before = now
