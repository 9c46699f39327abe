"""What hourly real-time prices say about batteries and hedges."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.functions.time import MARKET_TZ, local_date
from gridloom.operators.dedup import keep_first
from gridloom.session import ship_package

BLOCK_ROWS = 500_000
PAIRS = "location string, hub string, hours long, correlation double, hedge_ratio double, range double"


def storage_value(hourly: DataFrame, charges: int = 4, efficiency: float = 0.85, tz: str = MARKET_TZ) -> DataFrame:
    """The most a battery could have earned at each location on each market day.

    In each hour with a price the battery rests, buys 1 MWh as one charge, or sells
    ``efficiency`` MWh from one. It holds up to ``charges``, starts the day empty,
    and what is left at its end is worth nothing. ``hourly`` has ``location, hour,
    spp_mean``. Columns: ``location, market_day, hours, best_profit``.

    A day's prices, at most 25, meet in one row; the best profit for each number of
    charges held is carried through them in order of time.
    """
    days = (hourly.where("spp_mean is not null")
            .groupBy("location", local_date("hour", tz).alias("market_day"))
            .agg(F.sort_array(F.collect_list(F.struct("hour", "spp_mean"))).alias("prices")))

    def after(best: Column, hour: Column) -> Column:
        price = hour["spp_mean"]
        return F.array(*[F.greatest(best[held],
                                    best[held - 1] - price if held else F.lit(float("-inf")),
                                    best[held + 1] + price * efficiency if held < charges else F.lit(float("-inf")))
                         for held in range(charges + 1)])

    empty = F.array(F.lit(0.0), *[F.lit(float("-inf"))] * charges)
    return days.select("location", "market_day", F.size("prices").cast("bigint").alias("hours"),
                       F.array_max(F.aggregate("prices", empty, after)).alias("best_profit"))


def compare_with_hubs(prices: pa.Table, hubs: pa.Table) -> pa.Table:
    """How the prices of each location of a block move with those of each hub.

    ``prices`` has ``location, hour, price``, ``hubs`` has
    ``hub, hub_hour, hub_price``; a pair is compared over the hours that both have.
    """
    names = hubs.column("hub").combine_chunks().dictionary_encode()
    hours, column = np.unique(np.asarray(hubs.column("hub_hour")), return_inverse=True)
    shape = (len(names.dictionary), len(hours))
    of_hubs, known = np.zeros(shape), np.zeros(shape, dtype=bool)
    of_hubs[np.asarray(names.indices), column] = np.asarray(hubs.column("hub_price"))
    known[np.asarray(names.indices), column] = True

    locations = prices.column("location").combine_chunks().dictionary_encode("encode")
    codes, hour = np.asarray(locations.indices), np.asarray(prices.column("hour"))
    at = np.searchsorted(hours, hour)
    shared = np.flatnonzero(np.append(hours, -1)[at] == hour)
    shared = shared[np.argsort(codes[shared], kind="stable")]
    price, made = np.asarray(prices.column("price")), []
    for rows in np.split(shared, np.flatnonzero(np.diff(codes[shared])) + 1) if len(shared) else []:
        both, y = known[:, at[rows]], of_hubs[:, at[rows]]
        some = np.flatnonzero(both.any(axis=1))
        both, y = both[some], y[some]
        x, n = np.broadcast_to(price[rows], y.shape), both.sum(axis=1)
        spread = [np.where(both, v, -np.inf).max(axis=1) - np.where(both, v, np.inf).min(axis=1) for v in (x, y)]
        dx, dy = (np.where(both, v - (np.where(both, v, 0).sum(axis=1) / n)[:, None], 0) for v in (x, y))
        xy, xx, yy = ((a * b).sum(axis=1) / n for a, b in ((dx, dy), (dx, dx), (dy, dy)))
        made.append((np.full(len(some), codes[rows[0]]), some, n, xy, np.sqrt(xx) * np.sqrt(yy), yy, np.minimum(*spread)))
    code, hub, n, xy, deviations, yy, least = map(np.concatenate, zip(*made)) if made else [np.zeros(0, np.int64)] * 7

    def ratio(below: np.ndarray) -> pa.Array:
        return pa.array(xy / np.where(below == 0, 1, below), pa.float64(), mask=below == 0)

    return pa.table({"location": locations.dictionary.take(pa.array(code)).cast(pa.string()),
                     "hub": names.dictionary.take(pa.array(hub)).cast(pa.string()), "hours": pa.array(n, pa.int64()),
                     "correlation": ratio(deviations), "hedge_ratio": ratio(yy), "range": pa.array(least, pa.float64())})


def best_hedge_hub(hourly: DataFrame, hubs: DataFrame, least_hours: int = 168, least_range: float = 1e-6,
                   tie: float = 1e-9) -> DataFrame:
    """The hub whose hourly price follows each other location most closely.

    ``hourly`` has ``location, hour, spp_mean``, one row per location and hour, and is
    read several times, so pass a stored table; ``hubs`` names the hubs in ``location``. Pairs count if they share
    ``least_hours`` and both prices vary by ``least_range`` over them. Correlations
    within ``tie`` of the highest are equal, and the first hub by name wins.
    Columns: ``location, hub, hours, correlation, hedge_ratio`` (MWh of the hub that
    offset 1 MWh at the location).

    Locations are dealt into blocks, each of which gets the prices of the few hubs, so
    that no row is made for each hour of each pair.
    """
    ship_package(hourly.sparkSession)
    prices = hourly.where("spp_mean is not null and hour is not null").select(
        "location", F.unix_micros("hour").alias("hour"), F.col("spp_mean").alias("price"))
    names = hubs.select("location").distinct()
    blocks = max(1, ceil(hourly.count() / BLOCK_ROWS))
    of_hubs = prices.join(names, "location", "left_semi").select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.col("location").alias("hub"),
        F.col("hour").alias("hub_hour"), F.col("price").alias("hub_price"))
    others = prices.join(names, "location", "left_anti").withColumn("block", F.pmod(F.xxhash64("location"), F.lit(blocks)).cast("int"))
    pairs = others.groupBy("block").cogroup(of_hubs.groupBy("block")).applyInArrow(compare_with_hubs, PAIRS)
    usable = pairs.where((F.col("hours") >= least_hours) & (F.col("range") >= least_range)).drop("range")
    highest = F.max("correlation").over(Window.partitionBy("location"))  # One row per hub.
    close = usable.withColumn("highest", highest).where(F.col("correlation") >= F.col("highest") - tie)
    return keep_first(close.drop("highest"), ["location"], ["hub"])
