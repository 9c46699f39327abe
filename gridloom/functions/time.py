"""Time-zone, parsing and flooring column functions.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen. They assume a UTC session time zone (:func:`gridloom.session.use_utc`).

Three kinds of time appear in the feeds:

* instants (``TIMESTAMP``), such as ``interval_start_utc``;
* wall-clock times without a zone (``TIMESTAMP_NTZ``), such as a weather hour
  or a New York bar time with its zone removed;
* text, such as a market time with its offset, ``2024-11-03T01:15:00-05:00``.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 date-time with seconds, optional fraction, and an explicit
# offset or Z; 'T' or one blank between date and time.
ISO_WITH_OFFSET = (r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?"
                   r"(Z|[+-]\d{2}:\d{2})$")

# Fixed clock of the feature tables: UTC-05:00 all year, no daylight saving.
FEATURE_CLOCK = "-05:00"
# Market clock of the grid operator.
MARKET_TZ = "America/Chicago"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes null, so aggregates skip it as a missing value."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def parse_offset_timestamp(text) -> Column:
    """Strict per-row parse of an ISO-8601 date-time carrying an offset or Z.

    Anything else (empty text, ``NaT``, ``n/a``, month 13, a date without a
    time, a time without an offset) gives null, never an error.
    """
    text = _col(text)
    return F.when(text.rlike(ISO_WITH_OFFSET), text.try_cast("timestamp"))


def parse_timestamp(text, fmt: str) -> Column:
    """Parse text with one explicit datetime pattern (Spark's datetime
    patterns, e.g. ``yyyy-MM-dd HH:mm:ssXXX``); text that does not match
    gives null."""
    return F.try_to_timestamp(_col(text), F.lit(fmt))


def parse_lenient_timestamp(text) -> Column:
    """Lenient per-row parse: an offset or Z keeps its instant, naive text is
    read as UTC, and text that does not parse gives null.

    Each row is parsed on its own, so one format in a column does not decide
    how the other rows are read.
    """
    text = _col(text)
    with_zone = text.rlike(r"(Z|[+-]\d{2}:?\d{2})$")
    return F.when(with_zone, text.try_cast("timestamp")).otherwise(
        text.try_cast("timestamp_ntz").cast("timestamp"))


def standardize_time(df, t: str = "date"):
    """Standardize a feed's time column to an hourly instant in place: text
    is parsed leniently per row (an offset or Z keeps its instant, naive text
    is read as UTC), a zone-less timestamp is read as UTC, and the instant is
    floored to the hour. No de-duplication."""
    from pyspark.sql import types as T
    kind = df.schema[t].dataType
    if isinstance(kind, T.StringType):
        value = parse_lenient_timestamp(t)
    elif isinstance(kind, T.TimestampNTZType):
        value = F.col(t).cast("timestamp")
    else:
        value = F.col(t)
    return df.withColumn(t, floor_hour(value))


def floor_hour(ts) -> Column:
    """Truncate an instant to its whole hour; xx:45 maps to xx:00."""
    return F.date_trunc("HOUR", _col(ts))


def floor_hour_ntz(wall) -> Column:
    """Truncate a wall-clock time to its whole hour, keeping it zone-less."""
    return F.date_trunc("HOUR", _col(wall)).cast("timestamp_ntz")


def to_wall_clock(ts, tz) -> Column:
    """The wall-clock time (``TIMESTAMP_NTZ``) of an instant seen in zone ``tz``."""
    # Unlike convert_timezone, this looks up a fixed zone once and not in every row.
    return F.from_utc_timestamp(_col(ts).cast("timestamp"), tz).cast("timestamp_ntz")


def strip_zone(ts, tz) -> Column:
    """Keep the wall clock of an instant in ``tz`` and drop the zone."""
    return to_wall_clock(ts, tz)


def localize_wall_time(wall, tz) -> Column:
    """The instant of a wall-clock time in zone ``tz``.

    * A wall time that occurs twice (the repeated hour when clocks fall back)
      is ambiguous and becomes null.
    * A wall time skipped when clocks spring forward moves to the end of the
      gap, e.g. 02:30 in Chicago on 2024-03-10 becomes 03:00 CDT.
    * A null wall time or zone gives null.

    Valid for one-hour clock changes that happen on a whole UTC hour, which
    holds for every zone in use.
    """
    wall = _col(wall)
    tz_col = tz if isinstance(tz, Column) else F.lit(tz)
    utc = F.lit("UTC")
    as_utc = F.convert_timezone(tz_col, utc, wall)
    back = F.convert_timezone(utc, tz_col, as_utc)
    hour = F.expr("INTERVAL 1 HOUR")
    in_gap = back != wall
    twice = ((F.convert_timezone(utc, tz_col, as_utc + hour) == wall)
             | (F.convert_timezone(utc, tz_col, as_utc - hour) == wall))
    local = (F.when(in_gap, F.date_trunc("HOUR", as_utc).cast("timestamp_ntz"))
             .when(twice, F.lit(None).cast("timestamp_ntz"))
             .otherwise(as_utc))
    return local.cast("timestamp")


def combine_date_time(day_text, time_text) -> Column:
    """Join a ``yyyy-MM-dd`` day and a ``HH:mm:ss`` time into a zone-less
    timestamp; a missing or unparseable part gives null."""
    joined = F.concat(_col(day_text), F.lit(" "), _col(time_text))
    return F.when(
        joined.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
        joined.try_cast("timestamp_ntz"))


def format_timestamp(ts) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss`` text, 24-hour clock."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")


def local_date(ts, tz) -> Column:
    """Calendar date of an instant in zone ``tz``."""
    return F.to_date(to_wall_clock(ts, tz))


# ---------------------------------------------------------------------------
# Literal bounds, computed once on the driver and folded into the plan.
# ---------------------------------------------------------------------------

def utc(value: str | dt.datetime) -> dt.datetime:
    """An aware UTC datetime from ISO text (``Z`` or offset) or a datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def _zone(tz: str):
    if tz.startswith(("+", "-")):
        sign = -1 if tz[0] == "-" else 1
        hours, minutes = tz[1:].split(":")
        return dt.timezone(sign * dt.timedelta(hours=int(hours), minutes=int(minutes)))
    return ZoneInfo(tz)


def ts_literal(value: dt.datetime, wall_clock: bool = False) -> Column:
    """A timestamp literal. Aware datetimes become instants; with
    ``wall_clock`` a naive datetime becomes a zone-less ``TIMESTAMP_NTZ``,
    built from text so the driver's local zone never enters."""
    if wall_clock:
        return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return F.lit(utc(value))


def local_day(as_of: dt.datetime, tz: str) -> dt.date:
    """The calendar date of ``as_of`` in zone ``tz``."""
    return utc(as_of).astimezone(_zone(tz)).date()


def local_midnight(day: dt.date, tz: str) -> dt.datetime:
    """The UTC instant of midnight starting ``day`` in zone ``tz``."""
    zone = _zone(tz)
    return dt.datetime(day.year, day.month, day.day, tzinfo=zone).astimezone(dt.timezone.utc)


def day_window(as_of: dt.datetime, tz: str, back: int, ahead: int
               ) -> tuple[dt.datetime, dt.datetime]:
    """Half-open UTC bounds of whole local days around ``as_of``.

    From local midnight of ``as_of``'s local date minus ``back`` days,
    inclusive, to local midnight of that date plus ``ahead + 1`` days,
    exclusive.
    """
    day = local_day(as_of, tz)
    return (local_midnight(day - dt.timedelta(days=back), tz),
            local_midnight(day + dt.timedelta(days=ahead + 1), tz))
