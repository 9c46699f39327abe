"""Feature tables of many runs at once, each from what was known at its time.

Fitting and judging models takes the features of every past day as they were on
that day. Building them run by run scans all feeds once for each run. Here every
publication has a span in which it was the newest: from its own time to that of the
next publication of the same key. A run sees the publications whose span holds its
``as_of``, so one join by day and span serves all runs, and each feed is read once.

The results equal those of :mod:`gridloom.plans.features` for each run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridloom.functions.calendar import with_calendar
from gridloom.functions.time import (FEATURE_CLOCK, MARKET_TZ, day_window, floor_hour, local_date,
                                     local_day)
from gridloom.operators.dedup import keep_first, keep_last
from gridloom.operators.series import align_feeds, drop_incomplete, hourly_mean, priority_union
from gridloom.plans.features import FORECAST_COLUMNS, PAST_COLUMNS
from gridloom.schemas import WEATHER_MEASURES
from gridloom.sources.feeds import latest_by_publication, nan_as_null
from gridloom.sources.prices import (latest_delivery_day, text_day_prefilter, valid_realtime,
                                     with_interval_start)
from gridloom.sources.tables import Tables
from gridloom.sources.weather import RESPONSE_DAYS, flatten_hours

PUBLISHED = "publish_time_utc"
INTERVAL = "interval_start_utc"
#: Local days before and after its own that a run reads of each feed.
WINDOWS = {"load": (MARKET_TZ, 1, 4), "realtime": (MARKET_TZ, 1, 0),
           "actuals": (FEATURE_CLOCK, 1, 0), "forecast": (FEATURE_CLOCK, 0, 7)}


def daily_runs(first: dt.date, last: dt.date, at: dt.time = dt.time(20, 30)) -> list[dt.datetime]:
    """One ``as_of`` a day from ``first`` to ``last``, both included, in UTC."""
    return [dt.datetime.combine(first + dt.timedelta(days=i), at, dt.timezone.utc)
            for i in range((last - first).days + 1)]


class Runs:
    """The runs to build: a table of one small row each, and their common bounds.
    ``windows`` replaces some of WINDOWS."""

    def __init__(self, spark: SparkSession, as_ofs: Sequence[dt.datetime], **windows: tuple[str, int, int]):
        if not as_ofs:
            raise ValueError("no run given")
        self.first, self.last = min(as_ofs), max(as_ofs)
        self.windows = WINDOWS | windows
        windows = {name: [day_window(as_of, *window) for as_of in as_ofs] for name, window in self.windows.items()}
        self.bounds = {name: (min(a for a, _ in w), max(b for _, b in w)) for name, w in windows.items()}
        rows = [(as_of, local_day(as_of, MARKET_TZ), *[x for w in windows.values() for x in w[i]])
                for i, as_of in enumerate(as_ofs)]
        columns = ", ".join(f"{name}_start timestamp, {name}_end timestamp" for name in WINDOWS)
        self.table = spark.createDataFrame(rows, f"as_of timestamp, run_day date, {columns}")

    def seeing(self, rows: DataFrame, first_day: Column, last_day: Column, condition: Column) -> DataFrame:
        """``rows`` once for each run that has its day between two days, both
        included, and meets ``condition``; adds ``as_of`` and ``run_day``."""
        # Rows that no day sees get a null day, which meets no run. A filter, or the one that
        # Spark adds to a plain explode, would compute both days again before earlier joins.
        days = (rows.withColumn("_first", first_day).withColumn("_last", last_day)
                .withColumn("run_day", F.explode_outer(F.when(F.col("_first") <= F.col("_last"), F.sequence("_first", "_last")))))
        # One row for each run that the caller lists.
        return days.join(F.broadcast(self.table), "run_day").where(condition).select(*rows.columns, "as_of", "run_day")


def with_span(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``until``: when the next publication of the same key came, or null.
    ``order`` begins with the publication time."""
    later = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn("until", F.lead(order[0]).over(later))


def newest_for_run(published: str) -> Column:
    """Whether a publication was the newest of its key at the run's ``as_of``."""
    return (F.col("as_of") >= F.col(published)) & (F.col("until").isNull() | (F.col("as_of") < F.col("until")))


def known_at(raw: DataFrame, runs: Runs, keys: Sequence[str], window: str) -> DataFrame:
    """For each run the newest publication by then of every key in its window.

    ``keys`` end with the interval start. NaN is null. Runs on days outside a
    publication's span or window are never generated."""
    _, back, ahead = runs.windows[window]
    start, end = runs.bounds[window]
    rows = nan_as_null(raw.where((F.col(PUBLISHED) <= F.lit(runs.last)) & (F.col(INTERVAL) >= F.lit(start))
                                 & (F.col(INTERVAL) < F.lit(end))))
    spans = with_span(keep_last(rows, [*keys, PUBLISHED], []), keys, [PUBLISHED])
    day = F.to_date(INTERVAL)
    seen = runs.seeing(
        spans,
        F.greatest(local_date(PUBLISHED, MARKET_TZ), F.date_sub(day, ahead + 1)),
        F.least(local_date("until", MARKET_TZ), F.date_add(day, back + 1)),
        newest_for_run(PUBLISHED) & (F.col(INTERVAL) >= F.col(f"{window}_start")) & (F.col(INTERVAL) < F.col(f"{window}_end")))
    return seen.drop("until", "run_day")


def load_history(raw: DataFrame, runs: Runs) -> DataFrame:
    """``as_of, area, date, coast, system_total`` as the load feed had them."""
    rows = known_at(raw.select("area", INTERVAL, PUBLISHED, "coast", "system_total"), runs, ["area", INTERVAL], "load")
    return drop_incomplete(rows.select("as_of", "area", floor_hour(INTERVAL).alias("date"), "coast", "system_total"),
                           ["coast", "system_total"])


def price_history(rt_raw: DataFrame, da_raw: DataFrame, runs: Runs, past: bool) -> DataFrame:
    """``as_of, location, date, lmp`` as each run's price curve had them, for days
    from the run's yesterday on. Real-time prices only matter for the past half."""
    published = da_raw.where((F.col(PUBLISHED) <= F.lit(runs.last))
                             & (F.col("delivery_date") >= F.lit(local_day(runs.bounds["load"][0], MARKET_TZ))))
    published = nan_as_null(with_interval_start(published).where("interval_start is not null")
                            .select("location", "interval_start", "delivery_date", PUBLISHED, F.col("spp").alias("lmp")))
    keys = ["location", "interval_start"]
    spans = with_span(keep_last(published, [*keys, PUBLISHED], []), keys, [PUBLISHED])
    seen = runs.seeing(spans, local_date(PUBLISHED, MARKET_TZ),
                       F.least(local_date("until", MARKET_TZ), F.date_add("delivery_date", 1)), newest_for_run(PUBLISHED))
    seen = seen.select("as_of", "run_day", "location", floor_hour("interval_start").alias("date"), "lmp", "delivery_date")
    sources = [(2, seen.where("delivery_date = run_day")), (3, latest_delivery_day(seen, ["as_of", "location"]))]
    sources = [(rank, rows.select("as_of", "location", "date", "lmp")) for rank, rows in sources]
    if past:
        start, end = runs.bounds["realtime"]
        rows = valid_realtime(with_interval_start(text_day_prefilter(rt_raw, "time", start, end)))
        day = local_date("interval_start", MARKET_TZ)
        rows = runs.seeing(rows.select("location", "interval_start", "spp"), day, F.date_add(day, 1),
                           F.col("interval_start") <= F.col("as_of"))
        realtime = hourly_mean(rows, ["spp"], ["as_of", "location"], "interval_start", hour="date")
        sources.append((1, realtime.withColumnRenamed("spp", "lmp")))
    return priority_union(sources, ["as_of", "location", "date"]).drop("rank")


def renewables_history(tables: Tables, runs: Runs, past: bool, of_sites: bool = False) -> DataFrame:
    """``as_of, region, date`` with wind and solar actuals or forecasts; with
    ``of_sites``, only those of regions that some site is in."""
    columns = ["actual_wind_mw", "actual_solar_mw"] if past else ["wind_forecast_mw", "solar_forecast_mw"]
    name = "renew_actuals" if past else "renew_forecast"
    raw = tables.read(name)
    raw = tables.of_sites(raw, "region") if of_sites else raw
    rows = known_at(raw.select("region", INTERVAL, PUBLISHED, *columns), runs, ["region", INTERVAL], "actuals" if past else "forecast")
    if past:
        return drop_incomplete(hourly_mean(rows, columns, ["as_of", "region"], INTERVAL), columns)
    first = keep_first(rows.withColumn("date", floor_hour(INTERVAL)), ["as_of", "region", "date"], [INTERVAL])
    return drop_incomplete(first.select("as_of", "region", "date", *columns), columns)


def weather_history(docs: DataFrame, runs: Runs) -> DataFrame:
    """``as_of, station, date`` and the weather measures. Each response that some
    run saw is parsed once."""
    first = runs.bounds["load"][0] - dt.timedelta(days=RESPONSE_DAYS)
    docs = docs.where(F.col("requested_utc").between(F.lit(first), F.lit(runs.last)))
    spans = with_span(docs.select("doc_id", "station", "request_kind", "requested_utc"),
                      ["station", "request_kind"], ["requested_utc", "doc_id"])
    requested = local_date("requested_utc", MARKET_TZ)
    seen = runs.seeing(spans, requested, F.least(local_date("until", MARKET_TZ), F.date_add(requested, RESPONSE_DAYS + 1)),
                       newest_for_run("requested_utc")).select("doc_id", "as_of")
    hours = flatten_hours(docs.join(seen, "doc_id", "left_semi"), keep=("doc_id", "station")).where("date is not null")
    return hours.join(seen, "doc_id").select("as_of", "station", "date", *WEATHER_MEASURES)


def feature_history(tables: Tables, as_ofs: Sequence[dt.datetime], past: bool, tz: str = FEATURE_CLOCK) -> DataFrame:
    """The past or forecast feature table of every run in ``as_ofs``, in one plan.

    Columns are ``as_of`` and those of the feature table. An hour that several runs
    hold gives a row for each, and other runs never change a run's rows."""
    runs = Runs(tables.spark, as_ofs)
    half = F.col("date") <= F.col("as_of") if past else F.col("date") > F.col("as_of")
    realtime = text_day_prefilter(tables.rt_prices(), "time", *runs.bounds["realtime"])
    series = ("location", "price_location", "time")
    feeds = [("area", load_history(tables.of_sites(tables.load_forecast(), "area"), runs)),
             ("price_location", price_history(tables.of_sites(realtime, *series), tables.of_sites(tables.da_prices(), *series), runs, past)
              .withColumn("price_location", F.col("location"))),
             ("region", renewables_history(tables, runs, past, of_sites=True)),
             ("station", weather_history(tables.of_sites(tables.weather_docs(), "station", "station", "payload"), runs))]
    by_site = [tables.sites().select("site_id", key).join(rows.where(half), key).drop(key) for key, rows in feeds]
    joined = align_feeds(by_site, ["as_of", "site_id", "date"])
    return with_calendar(joined, "date", tz).select("as_of", *(PAST_COLUMNS if past else FORECAST_COLUMNS))


def with_actual_coast(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add ``actual_coast``: the last coast load ever published for the site's area
    and the row's hour, null if there is none."""
    newest = latest_by_publication(tables.load_forecast().select("area", INTERVAL, PUBLISHED, "coast"), ["area", INTERVAL])
    actual = (tables.sites().select("site_id", "area").join(newest, "area")
              .select("site_id", F.col(INTERVAL).alias("date"), F.col("coast").alias("actual_coast")))
    return rows.join(actual, ["site_id", "date"], "left").select(*rows.columns, "actual_coast")


def forecast_feature_history(tables: Tables, as_ofs: Sequence[dt.datetime]) -> DataFrame:
    """Every run's forecast features with ``lead_hours``, from the run's hour to the
    row's, and the load that followed (``actual_coast``)."""
    rows = feature_history(tables, as_ofs, past=False)
    lead = (F.unix_seconds("date") - F.unix_seconds(floor_hour("as_of"))) / 3600
    rows = rows.select("as_of", lead.cast("int").alias("lead_hours"), *FORECAST_COLUMNS)
    return with_actual_coast(rows, tables)
