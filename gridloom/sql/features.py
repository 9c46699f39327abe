"""DuckDB statements for the weather, feature-table and report jobs.

They share common table expressions, so each statement is assembled from
the fragments below; every fragment states one feed at one ``as_of``, whose
clock values :func:`bind` fills in (``@as_of@`` and the local day bounds).
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

AS_OF = "TIMESTAMPTZ '@as_of@+00'"
AS_OF_NAIVE = "TIMESTAMP '@as_of@'"
ISO = r"'\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})'"

# Hour entries of every valid payload, with the wall time and its instant in
# the payload's zone: null when the wall time occurs twice, the end of the gap
# when it was skipped.
WEATHER_HOURS = """
valid_docs AS (
    SELECT doc_id, station, request_kind, requested_utc, CAST(payload AS JSON) AS j
    FROM weather_docs
    WHERE json_valid(payload) AND json_type(CAST(payload AS JSON)) = 'OBJECT'
      AND json_type(CAST(payload AS JSON), '$.days') = 'ARRAY'
), doc_days AS (
    SELECT doc_id, station, request_kind, requested_utc, j ->> '$.timezone' AS timezone,
           unnest(from_json(j -> '$.days', '["JSON"]')) AS d
    FROM valid_docs
), doc_hours AS (
    SELECT doc_id, station, request_kind, requested_utc, timezone, d ->> '$.datetime' AS day_text,
           unnest(from_json(d -> '$.hours', '["JSON"]')) AS h
    FROM doc_days
    WHERE json_type(d, '$.hours') = 'ARRAY'
), hours_wall AS (
    SELECT doc_id, station, request_kind, requested_utc, timezone, day_text,
           h ->> '$.datetime' AS hour_text,
           CAST(h ->> '$.datetimeEpoch' AS BIGINT) AS epoch,
           CASE WHEN regexp_full_match(day_text || ' ' || (h ->> '$.datetime'),
                                       '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                THEN try_cast(day_text || ' ' || (h ->> '$.datetime') AS TIMESTAMP) END AS wall,
           CAST(h ->> '$.temp' AS DOUBLE) AS temp, CAST(h ->> '$.dew' AS DOUBLE) AS dew,
           CAST(h ->> '$.humidity' AS DOUBLE) AS humidity, CAST(h ->> '$.precip' AS DOUBLE) AS precip,
           CAST(h ->> '$.snow' AS DOUBLE) AS snow, CAST(h ->> '$.windspeed' AS DOUBLE) AS windspeed,
           CAST(h ->> '$.pressure' AS DOUBLE) AS pressure,
           CAST(h ->> '$.cloudcover' AS DOUBLE) AS cloudcover,
           CAST(h ->> '$.visibility' AS DOUBLE) AS visibility,
           CAST(h ->> '$.solarradiation' AS DOUBLE) AS solarradiation,
           CAST(h ->> '$.solarenergy' AS DOUBLE) AS solarenergy
    FROM doc_hours
), hours_utc AS (
    SELECT *, timezone(timezone, wall) AS u FROM hours_wall
), weather_hours AS (
    SELECT *,
           CASE WHEN wall IS NULL OR timezone IS NULL THEN NULL
                WHEN timezone(timezone, u) <> wall THEN date_trunc('hour', timezone('UTC', u))
                WHEN timezone(timezone, u - INTERVAL 1 HOUR) = wall
                  OR timezone(timezone, u + INTERVAL 1 HOUR) = wall THEN NULL
                ELSE timezone('UTC', u) END AS instant
    FROM hours_utc
)"""

MEASURES = ("temp, dew, humidity, precip, snow, windspeed, pressure, cloudcover, visibility, "
            "solarradiation, solarenergy")

WEATHER_FEED = WEATHER_HOURS + """, chosen AS (
    SELECT doc_id FROM weather_docs WHERE requested_utc <= """ + AS_OF + """
    QUALIFY row_number() OVER (PARTITION BY station, request_kind
                               ORDER BY requested_utc DESC, doc_id DESC) = 1
), weather AS (
    SELECT station, date_trunc('hour', instant) AS date, """ + MEASURES + """,
           date_trunc('hour', instant) <= """ + AS_OF_NAIVE + """ AS is_past
    FROM weather_hours WHERE doc_id IN (SELECT doc_id FROM chosen) AND instant IS NOT NULL
)"""

LOAD = """
load AS (
    SELECT area, date_trunc('hour', timezone('UTC', interval_start_utc)) AS date, coast,
           system_total,
           date_trunc('hour', timezone('UTC', interval_start_utc)) <= """ + AS_OF_NAIVE + """ AS is_past
    FROM (SELECT DISTINCT area, interval_start_utc,
                 CASE WHEN isnan(coast) THEN NULL ELSE coast END AS coast,
                 CASE WHEN isnan(system_total) THEN NULL ELSE system_total END AS system_total
          FROM load_forecast
          WHERE publish_time_utc <= """ + AS_OF + """
            AND interval_start_utc >= TIMESTAMPTZ '@chicago_d1@+00'
            AND interval_start_utc < TIMESTAMPTZ '@chicago_d6@+00'
          QUALIFY publish_time_utc = max(publish_time_utc)
              OVER (PARTITION BY area, interval_start_utc))
    WHERE coast IS NOT NULL AND system_total IS NOT NULL
)"""

PRICE = """
rt AS (
    SELECT location, date_trunc('hour', timezone('UTC', ts)) AS date, avg(spp) AS lmp
    FROM (SELECT location,
                 CASE WHEN regexp_full_match(time, """ + ISO + """)
                      THEN try_cast(time AS TIMESTAMPTZ) END AS ts,
                 CASE WHEN isnan(spp) THEN NULL ELSE spp END AS spp
          FROM rt_prices WHERE lower(trim(market)) = 'real_time_15_min')
    WHERE ts IS NOT NULL AND ts <= """ + AS_OF + """
      AND ts >= TIMESTAMPTZ '@chicago_d1@+00' AND ts < TIMESTAMPTZ '@chicago_d_next@+00'
    GROUP BY 1, 2
), da AS (
    SELECT DISTINCT location, ts, delivery_date, spp
    FROM (SELECT location,
                 CASE WHEN regexp_full_match(time, """ + ISO + """)
                      THEN try_cast(time AS TIMESTAMPTZ) END AS ts,
                 delivery_date, publish_time_utc,
                 CASE WHEN isnan(spp) THEN NULL ELSE spp END AS spp
          FROM da_prices WHERE publish_time_utc <= """ + AS_OF + """)
    WHERE ts IS NOT NULL
    QUALIFY publish_time_utc = max(publish_time_utc) OVER (PARTITION BY location, ts)
), ranked AS (
    SELECT location, date, lmp, 1 AS r FROM rt
    UNION ALL SELECT location, date_trunc('hour', timezone('UTC', ts)), spp, 2 FROM da
        WHERE delivery_date = DATE '@chicago_day@'
    UNION ALL SELECT location, date_trunc('hour', timezone('UTC', ts)), spp, 3 FROM da
        QUALIFY delivery_date = max(delivery_date) OVER (PARTITION BY location)
), price AS (
    SELECT location, date, lmp, date <= """ + AS_OF_NAIVE + """ AS is_past
    FROM ranked QUALIFY r = min(r) OVER (PARTITION BY location, date)
)"""

RENEW_ACTUAL = """
act AS (
    SELECT DISTINCT region, interval_start_utc,
           CASE WHEN isnan(actual_wind_mw) THEN NULL ELSE actual_wind_mw END AS wind,
           CASE WHEN isnan(actual_solar_mw) THEN NULL ELSE actual_solar_mw END AS solar
    FROM renew_actuals
    WHERE publish_time_utc <= """ + AS_OF + """
      AND interval_start_utc >= TIMESTAMPTZ '@fixed_d1@+00'
      AND interval_start_utc < TIMESTAMPTZ '@fixed_d_next@+00'
    QUALIFY publish_time_utc = max(publish_time_utc) OVER (PARTITION BY region, interval_start_utc)
), renew_actual AS (
    SELECT * FROM (SELECT region, date_trunc('hour', timezone('UTC', interval_start_utc)) AS date,
                          avg(wind) AS actual_wind_mw, avg(solar) AS actual_solar_mw
                   FROM act GROUP BY 1, 2)
    WHERE actual_wind_mw IS NOT NULL AND actual_solar_mw IS NOT NULL
)"""

RENEW_FORECAST = """
fc AS (
    SELECT DISTINCT region, interval_start_utc,
           CASE WHEN isnan(wind_forecast_mw) THEN NULL ELSE wind_forecast_mw END AS wind,
           CASE WHEN isnan(solar_forecast_mw) THEN NULL ELSE solar_forecast_mw END AS solar
    FROM renew_forecast
    WHERE publish_time_utc <= """ + AS_OF + """
      AND interval_start_utc >= TIMESTAMPTZ '@fixed_d0@+00'
      AND interval_start_utc < TIMESTAMPTZ '@fixed_d8@+00'
    QUALIFY publish_time_utc = max(publish_time_utc) OVER (PARTITION BY region, interval_start_utc)
), renew_forecast_hourly AS (
    SELECT * FROM (
        SELECT region, date_trunc('hour', timezone('UTC', interval_start_utc)) AS date,
               wind AS wind_forecast_mw, solar AS solar_forecast_mw
        FROM fc
        QUALIFY interval_start_utc = min(interval_start_utc)
            OVER (PARTITION BY region, date_trunc('hour', timezone('UTC', interval_start_utc))))
    WHERE wind_forecast_mw IS NOT NULL AND solar_forecast_mw IS NOT NULL
)"""

CALENDAR = """
       CAST(year(j.date - INTERVAL 5 HOUR) AS INTEGER) AS year,
       CAST(month(j.date - INTERVAL 5 HOUR) AS INTEGER) AS month,
       CAST(day(j.date - INTERVAL 5 HOUR) AS INTEGER) AS day,
       CAST(isodow(j.date - INTERVAL 5 HOUR) - 1 AS INTEGER) AS dayofweek,
       CAST(hour(j.date - INTERVAL 5 HOUR) AS INTEGER) AS hour,
       CAST(CASE WHEN isodow(j.date - INTERVAL 5 HOUR) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       sin(2 * pi() * hour(j.date - INTERVAL 5 HOUR) / 24) AS hour_sin"""


def _feature_join(past: bool) -> str:
    half = "" if past else "NOT "
    renew = "renew_actual" if past else "renew_forecast_hourly"
    renew_cols = ("r.actual_wind_mw, r.actual_solar_mw" if past
                  else "r.wind_forecast_mw, r.solar_forecast_mw")
    return """
features AS (
    SELECT s.site_id, l.date, l.coast, l.system_total, p.lmp, p.location, """ + renew_cols + """,
           w.temp, w.dew, w.humidity, w.precip, w.snow, w.windspeed, w.pressure, w.cloudcover,
           w.visibility, w.solarradiation, w.solarenergy
    FROM sites s
    JOIN load l ON l.area = s.area AND """ + half + """l.is_past
    JOIN price p ON p.location = s.price_location AND p.date = l.date AND """ + half + """p.is_past
    JOIN """ + renew + """ r ON r.region = s.region AND r.date = l.date
    JOIN weather w ON w.station = s.station AND w.date = l.date AND """ + half + """w.is_past
)"""


def _feature_table(past: bool) -> str:
    renew = RENEW_ACTUAL if past else RENEW_FORECAST
    renew_cols = ("actual_wind_mw, actual_solar_mw" if past
                  else "wind_forecast_mw, solar_forecast_mw")
    return ("WITH " + WEATHER_FEED + "," + LOAD + "," + PRICE + "," + renew + ","
            + _feature_join(past) + """
SELECT site_id, date, coast, system_total, lmp, location, """ + renew_cols + """,
       """ + MEASURES + "," + CALENDAR + """
FROM features j""")


def bind(template: str, as_of: dt.datetime) -> str:
    """Fill a template's clock placeholders for one ``as_of`` (UTC)."""
    as_of = as_of.astimezone(dt.timezone.utc)
    chicago = as_of.astimezone(ZoneInfo("America/Chicago")).date()
    fixed = (as_of - dt.timedelta(hours=5)).date()

    def midnight(day: dt.date, zone) -> str:
        start = dt.datetime(day.year, day.month, day.day, tzinfo=zone)
        return start.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")

    chi = ZoneInfo("America/Chicago")
    five = dt.timezone(dt.timedelta(hours=-5))
    values = {
        "as_of": as_of.strftime("%Y-%m-%d %H:%M:%S"),
        "chicago_day": chicago.isoformat(),
        "chicago_d1": midnight(chicago - dt.timedelta(days=1), chi),
        "chicago_d6": midnight(chicago + dt.timedelta(days=5), chi),
        "chicago_d_next": midnight(chicago + dt.timedelta(days=1), chi),
        "fixed_d1": midnight(fixed - dt.timedelta(days=1), five),
        "fixed_d0": midnight(fixed, five),
        "fixed_d_next": midnight(fixed + dt.timedelta(days=1), five),
        "fixed_d8": midnight(fixed + dt.timedelta(days=8), five),
    }
    for key, value in values.items():
        template = template.replace(f"@{key}@", value)
    return template


NOW = dt.datetime(2024, 11, 12, 20, 30, tzinfo=dt.timezone.utc)
BEFORE = dt.datetime(2024, 11, 11, 20, 30, tzinfo=dt.timezone.utc)
PAST_TEMPLATE = _feature_table(True)
FORECAST_TEMPLATE = _feature_table(False)


def past_table(as_of: dt.datetime = NOW) -> str:
    return bind(PAST_TEMPLATE, as_of)


def forecast_table(as_of: dt.datetime = NOW) -> str:
    return bind(FORECAST_TEMPLATE, as_of)


FLATTEN_WEATHER_HOURS = "WITH " + WEATHER_HOURS + """
SELECT doc_id, station, request_kind, day_text, hour_text, epoch, timezone,
       date_trunc('hour', instant) AS date, """ + MEASURES + """
FROM weather_hours"""

LOCALIZE_WALL_TIME = "WITH " + WEATHER_HOURS + """
SELECT doc_id, wall, timezone, instant FROM weather_hours"""

COMBINE_DATE_TIME = "WITH " + WEATHER_HOURS + """
SELECT doc_id, day_text, hour_text, wall FROM weather_hours"""

UNION_WEATHER_REQUESTS = "WITH " + WEATHER_HOURS + """
SELECT doc_id, request_kind, day_text, hour_text, epoch, temp FROM weather_hours"""

SPLIT_AT_AS_OF = bind("WITH " + WEATHER_HOURS + """
SELECT doc_id, station, date_trunc('hour', instant) AS date,
       CASE WHEN date_trunc('hour', instant) <= """ + AS_OF_NAIVE + """ THEN 'past' ELSE 'future' END AS half
FROM weather_hours WHERE instant IS NOT NULL""", NOW)

WEATHER_FEED_QUERY = bind("WITH " + WEATHER_FEED + """
SELECT station, date, """ + MEASURES + """, is_past FROM weather""", NOW)

INGEST_WEATHER_DOCS = """
SELECT doc_id, station, request_kind,
       coalesce(json_valid(payload) AND json_type(CAST(payload AS JSON)) = 'OBJECT'
                AND json_type(CAST(payload AS JSON), '$.days') = 'ARRAY', false) AS valid,
       CASE WHEN json_valid(payload) AND json_type(CAST(payload AS JSON), '$.days') = 'ARRAY'
            THEN CAST(json_array_length(CAST(payload AS JSON), '$.days') AS INTEGER) ELSE 0 END AS n_days,
       CASE WHEN json_valid(payload) AND json_type(CAST(payload AS JSON), '$.days') = 'ARRAY'
            THEN CAST(coalesce((SELECT sum(CASE WHEN json_type(x, '$.hours') = 'ARRAY'
                                                THEN json_array_length(x, '$.hours') ELSE 0 END)
                                FROM (SELECT unnest(from_json(CAST(payload AS JSON) -> '$.days',
                                                              '["JSON"]')) AS x)), 0) AS INTEGER)
            ELSE 0 END AS n_hours,
       CASE WHEN json_valid(payload) AND json_type(CAST(payload AS JSON), '$.days') = 'ARRAY'
            THEN CAST(payload AS JSON) ->> '$.timezone' END AS timezone
FROM weather_docs"""

# Per site, the first 24 forecast hours and the last 48 past hours.
FIRST_N_PER_SERIES = "SELECT site_id, date, coast FROM (" + forecast_table() + """)
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY date) <= 24"""
LAST_N_PER_SERIES = "SELECT site_id, date, coast FROM (" + past_table() + """)
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY date DESC) <= 48"""
SORT_BY_TIME = "SELECT site_id, date, coast FROM (" + past_table() + ") ORDER BY date NULLS LAST, site_id"

# Per site and model feature, the past minimum and maximum.
_FEATURES = ["temp", "dew", "humidity", "precip", "snow", "windspeed", "pressure", "cloudcover",
             "visibility", "solarradiation", "solarenergy", "lmp", "actual_wind_mw",
             "actual_solar_mw", "year", "month", "day", "dayofweek", "hour", "is_weekend",
             "is_hurricane", "hour_sin", "coast"]
FIT_MIN_MAX = " UNION ALL ".join(
    "SELECT site_id, '{name}' AS feature, min(CAST({col} AS DOUBLE)) AS min, "
    "max(CAST({col} AS DOUBLE)) AS max FROM past GROUP BY site_id".format(
        name="sealevelpressure" if f == "pressure" else f,
        col="0" if f == "is_hurricane" else f)
    for f in _FEATURES)
FIT_MIN_MAX = "WITH past AS (" + past_table() + ") " + FIT_MIN_MAX

# Stored forecast rows (2024-11-11 batch) before the 2024-11-12 batch's first hour per site.
ROWS_BEFORE_BATCH = ("WITH old AS (" + forecast_table(BEFORE) + "), new AS ("
                     + forecast_table(NOW) + """), cut AS (
    SELECT site_id, min(date) AS cutoff FROM new GROUP BY site_id)
SELECT old.site_id, old.date FROM old LEFT JOIN cut ON old.site_id = cut.site_id
WHERE cut.cutoff IS NULL OR old.date < cut.cutoff""")

# Audit of merging the 2024-11-12 past batch into the store made from the 2024-11-11 batch.
WRITE_AUDIT = ("WITH old AS (SELECT DISTINCT site_id, date FROM (" + past_table(BEFORE)
               + ")), new AS (SELECT DISTINCT site_id, date FROM (" + past_table(NOW) + """))
SELECT TIMESTAMP '2024-11-12 20:30:00' AS as_of, 'past' AS store, 'appended' AS action,
       (SELECT count(*) FROM new) AS batch_rows,
       (SELECT count(*) FROM new WHERE (site_id, date) NOT IN (SELECT (site_id, date) FROM old)) AS new_rows,
       (SELECT count(*) FROM old) + (SELECT count(*) FROM new
           WHERE (site_id, date) NOT IN (SELECT (site_id, date) FROM old)) AS total_rows,
       (SELECT min(date) FROM new) AS first_date, (SELECT max(date) FROM new) AS last_date""")


def _store_keys() -> str:
    return ("WITH p1 AS (SELECT DISTINCT site_id, date FROM (" + past_table(BEFORE) + ")), "
            "p2 AS (SELECT DISTINCT site_id, date FROM (" + past_table(NOW) + ")), "
            "f1 AS (SELECT DISTINCT site_id, date FROM (" + forecast_table(BEFORE) + ")), "
            "f2 AS (SELECT DISTINCT site_id, date FROM (" + forecast_table(NOW) + ")), "
            """past AS (SELECT * FROM p1 UNION SELECT * FROM p2),
cut AS (SELECT site_id, min(date) AS cutoff FROM f2 GROUP BY site_id),
forecast AS (
    SELECT f1.site_id, f1.date FROM f1 LEFT JOIN cut ON f1.site_id = cut.site_id
    WHERE cut.cutoff IS NULL OR f1.date < cut.cutoff
    UNION ALL SELECT site_id, date FROM f2)""")


# Audit rows of refreshing empty stores at 2024-11-11 and then 2024-11-12, 20:30Z.
REFRESH_STORES = _store_keys() + """
SELECT TIMESTAMP '2024-11-11 20:30:00' AS as_of, 'past' AS store, 'created' AS action,
       count(*) AS batch_rows, count(*) AS total_rows, min(date) AS first_date,
       max(date) AS last_date FROM p1
UNION ALL SELECT TIMESTAMP '2024-11-11 20:30:00', 'forecast', 'created', count(*), count(*),
       min(date), max(date) FROM f1
UNION ALL SELECT TIMESTAMP '2024-11-12 20:30:00', 'past', 'appended', (SELECT count(*) FROM p2),
       (SELECT count(*) FROM past), (SELECT min(date) FROM p2), (SELECT max(date) FROM p2)
UNION ALL SELECT TIMESTAMP '2024-11-12 20:30:00', 'forecast', 'replaced', (SELECT count(*) FROM f2),
       (SELECT count(*) FROM forecast), (SELECT min(date) FROM f2), (SELECT max(date) FROM f2)"""

# Stores after the two refreshes, per store and site.
RESTART_STORE_REFRESH = _store_keys() + """
SELECT 'past' AS store, site_id, count(*) AS rows, min(date) AS first_date, max(date) AS last_date
FROM past GROUP BY site_id
UNION ALL SELECT 'forecast', site_id, count(*), min(date), max(date) FROM forecast GROUP BY site_id"""

_ALL_FEEDS = ("WITH " + WEATHER_FEED + "," + LOAD + "," + PRICE + "," + RENEW_ACTUAL + ","
              + RENEW_FORECAST + ", fp AS (" + PAST_TEMPLATE + "), ff AS ("
              + FORECAST_TEMPLATE + ")")

# Time range and rows of each feed half and both feature tables.
FEED_TIME_RANGES = bind(_ALL_FEEDS + """, found AS (
    SELECT CASE WHEN is_past THEN 'load_past' ELSE 'load_future' END AS name,
           min(date) AS first_date, max(date) AS last_date, count(*) AS rows FROM load GROUP BY 1
    UNION ALL SELECT CASE WHEN is_past THEN 'price_past' ELSE 'price_future' END,
           min(date), max(date), count(*) FROM price GROUP BY 1
    UNION ALL SELECT CASE WHEN is_past THEN 'weather_past' ELSE 'weather_future' END,
           min(date), max(date), count(*) FROM weather GROUP BY 1
    UNION ALL SELECT 'renew_actual', min(date), max(date), count(*) FROM renew_actual
    UNION ALL SELECT 'renew_forecast', min(date), max(date), count(*) FROM renew_forecast_hourly
    UNION ALL SELECT 'feature_past', min(date), max(date), count(*) FROM fp
    UNION ALL SELECT 'feature_forecast', min(date), max(date), count(*) FROM ff
)
SELECT n.name, f.first_date, f.last_date, coalesce(f.rows, 0) AS rows
FROM (VALUES ('load_past'), ('load_future'), ('price_past'), ('price_future'), ('renew_actual'),
             ('renew_forecast'), ('weather_past'), ('weather_future'), ('feature_past'),
             ('feature_forecast')) AS n(name)
LEFT JOIN found f ON f.name = n.name""", NOW)

# Per site, the last future hour of each feed and of the forecast table.
FORECAST_HORIZON_BY_SITE = bind(_ALL_FEEDS + """
SELECT s.site_id,
       (SELECT max(date) FROM load WHERE NOT is_past AND area = s.area) AS load_last,
       (SELECT max(date) FROM price WHERE NOT is_past AND location = s.price_location) AS price_last,
       (SELECT max(date) FROM renew_forecast_hourly WHERE region = s.region) AS renew_last,
       (SELECT max(date) FROM weather WHERE NOT is_past AND station = s.station) AS weather_last,
       (SELECT max(date) FROM ff WHERE ff.site_id = s.site_id) AS joint_last
FROM sites s""", NOW)

# Per site, distinct past hours of each feed and of the past table.
FEATURE_COVERAGE_REPORT = bind(_ALL_FEEDS + """
SELECT s.site_id,
       (SELECT count(DISTINCT date) FROM load WHERE is_past AND area = s.area) AS load_hours,
       (SELECT count(DISTINCT date) FROM price WHERE is_past AND location = s.price_location)
           AS price_hours,
       (SELECT count(DISTINCT date) FROM renew_actual WHERE region = s.region) AS renew_hours,
       (SELECT count(DISTINCT date) FROM weather WHERE is_past AND station = s.station)
           AS weather_hours,
       (SELECT count(DISTINCT date) FROM fp WHERE fp.site_id = s.site_id) AS joined_hours
FROM sites s""", NOW)

# Every day's run at 20:30Z, as the jobs that cover many runs have them by default.
DAILY_RUNS = [dt.datetime(2024, 10, 22, 20, 30, tzinfo=dt.timezone.utc) + dt.timedelta(days=i) for i in range(25)]


def _each_run(table) -> str:
    return " UNION ALL ".join(f"SELECT TIMESTAMP '{run:%Y-%m-%d %H:%M:%S}' AS as_of, * FROM ({table(run)})" for run in DAILY_RUNS)


# Forecast features of every run, with the last published load of the same hour.
FORECAST_FEATURE_HISTORY = "WITH runs AS (" + _each_run(forecast_table) + """), final AS (
    SELECT DISTINCT area, timezone('UTC', interval_start_utc) AS date, CASE WHEN isnan(coast) THEN NULL ELSE coast END AS coast
    FROM load_forecast QUALIFY publish_time_utc = max(publish_time_utc) OVER (PARTITION BY area, interval_start_utc))
SELECT runs.*, CAST(date_diff('hour', date_trunc('hour', as_of), runs.date) AS INTEGER) AS lead_hours, final.coast AS actual_coast
FROM runs JOIN sites s ON s.site_id = runs.site_id LEFT JOIN final ON final.area = s.area AND final.date = runs.date"""

# Values of every past hour that differ between the first run that had it and the last.
_LOGGED = ["coast", "system_total", "lmp", "actual_wind_mw", "actual_solar_mw", *MEASURES.split(", ")]
RESTATE_PAST_STORE = "WITH runs AS (" + _each_run(past_table) + """), seen AS (
    SELECT *, min(as_of) OVER w AS first_run, max(as_of) OVER w AS last_run FROM runs WINDOW w AS (PARTITION BY site_id, date)
), old AS (SELECT DISTINCT * FROM seen WHERE as_of = first_run), new AS (SELECT DISTINCT * FROM seen WHERE as_of = last_run),
changes AS (""" + " UNION ALL ".join(
    f"SELECT old.site_id, old.date, '{c}' AS column_name, old.{c} AS stored_value, new.{c} AS restated_value "
    "FROM old JOIN new ON old.site_id = new.site_id AND old.date = new.date" for c in _LOGGED) + """)
SELECT * FROM changes
WHERE (stored_value IS NULL) <> (restated_value IS NULL)
   OR abs(stored_value - restated_value) > 1e-9 * greatest(abs(stored_value), abs(restated_value))"""

# Longest runs of hours that each series lacks.
REFETCH_RANGES = "WITH " + WEATHER_HOURS + """, prices AS (
    SELECT location, CASE WHEN regexp_full_match(time, """ + ISO + """) THEN try_cast(time AS TIMESTAMPTZ) END AS ts
    FROM rt_prices WHERE lower(trim(market)) = 'real_time_15_min' AND spp IS NOT NULL AND NOT isnan(spp)
), newest_load AS (
    SELECT * FROM load_forecast QUALIFY publish_time_utc = max(publish_time_utc) OVER (PARTITION BY area, interval_start_utc)
), newest_renewables AS (
    SELECT * FROM renew_actuals QUALIFY publish_time_utc = max(publish_time_utc) OVER (PARTITION BY region, interval_start_utc)
), covered AS (
    SELECT 'price' AS feed, location AS series, date_trunc('hour', timezone('UTC', ts)) AS hour FROM prices WHERE ts IS NOT NULL
    UNION SELECT 'load', area, timezone('UTC', interval_start_utc) FROM newest_load
        WHERE coast IS NOT NULL AND NOT isnan(coast) AND system_total IS NOT NULL AND NOT isnan(system_total)
    UNION SELECT 'renewables', region, date_trunc('hour', timezone('UTC', interval_start_utc)) AS hour FROM newest_renewables
        GROUP BY region, hour HAVING count(*) FILTER (WHERE NOT isnan(actual_wind_mw)) > 0
                                 AND count(*) FILTER (WHERE NOT isnan(actual_solar_mw)) > 0
    UNION SELECT 'weather', station, date_trunc('hour', instant) FROM weather_hours WHERE request_kind = 'yesterday'
), series AS (
    SELECT DISTINCT 'price' AS feed, location AS series FROM rt_prices UNION SELECT 'load', area FROM load_forecast
    UNION SELECT 'renewables', region FROM renew_actuals UNION SELECT 'weather', station FROM weather_docs
), missing AS (
    SELECT feed, series, hour, hour - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY feed, series ORDER BY hour) AS run
    FROM series, (SELECT unnest(generate_series(TIMESTAMP '2024-10-20', TIMESTAMP '2024-11-16 23:00:00', INTERVAL 1 HOUR)) AS hour)
    WHERE (feed, series, hour) NOT IN (SELECT (feed, series, hour) FROM covered WHERE hour IS NOT NULL)
)
SELECT feed, series, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS hours FROM missing GROUP BY feed, series, run"""

# The first of up to three runs that has a past row keeps it; the last run's forecast is
# scored by the mean scaled temperature of the 24 rows that end at each hour.
DAILY_FORECAST_RUN = "WITH store AS (SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT {i} AS run, * FROM ({past_table(NOW - dt.timedelta(days=2 - i))})" for i in range(3)) + """)
    QUALIFY row_number() OVER (PARTITION BY site_id, date ORDER BY run) = 1
), fitted AS (
    SELECT site_id, min(temp) AS low, max(temp) AS high, min(coast) AS coast_low, max(coast) AS coast_high FROM store GROUP BY 1
), steps AS (
    SELECT DISTINCT site_id, date, temp, true AS is_forecast FROM (""" + forecast_table() + """)
    UNION ALL (SELECT site_id, date, temp, false FROM store QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY date DESC) <= 23)
), scaled AS (
    SELECT s.*, coast_low, coast_high, CASE WHEN temp IS NULL THEN NULL WHEN high = low THEN 0 ELSE (temp - low) / (high - low) END AS x
    FROM steps s LEFT JOIN fitted USING (site_id)
), scored AS (
    SELECT *, CASE WHEN count(x) OVER w = 24 THEN avg(x) OVER w END AS score
    FROM scaled WINDOW w AS (PARTITION BY site_id ORDER BY date ROWS 23 PRECEDING)
)
SELECT site_id, date, score * (coast_high - coast_low) + coast_low AS predicted_coast FROM scored WHERE is_forecast"""


def _last(value: str, source: str, key: str, t: str = "interval_start_utc", order: str = "publish_time_utc") -> str:
    """The last published value of each series and interval that isn't missing."""
    return (f"SELECT {key} AS series, timezone('UTC', {t}) AS date, {value} AS value FROM {source} "
            f"WHERE {value} IS NOT NULL AND NOT isnan({value}) AND {t} IS NOT NULL "
            f"QUALIFY row_number() OVER (PARTITION BY {key}, {t} ORDER BY {order} DESC, {value} DESC) = 1")


def _hour_means(value: str) -> str:
    return f"SELECT series, date_trunc('hour', date) AS date, avg(value) AS value FROM ({_last(value, 'renew_actuals', 'region')}) GROUP BY ALL"


def _hour_weather(measure: str) -> str:
    return (f"SELECT station AS series, date_trunc('hour', instant) AS date, {measure} AS value, request_kind = 'yesterday' AS measured "
            f"FROM weather_hours WHERE {measure} IS NOT NULL AND instant IS NOT NULL QUALIFY row_number() OVER (PARTITION BY station, "
            f"date_trunc('hour', instant) ORDER BY request_kind = 'yesterday' DESC, requested_utc DESC, doc_id DESC, {measure} DESC) = 1")


_SOURCES = {
    "coast": ("area", _last("coast", "load_forecast", "area")),
    "system_total": ("area", _last("system_total", "load_forecast", "area")),
    "realtime": ("price_location", "SELECT location AS series, date_trunc('hour', timezone('UTC', ts)) AS date, avg(spp) AS value FROM realtime_rows WHERE ts IS NOT NULL GROUP BY ALL"),
    "day_ahead": ("price_location", _last("spp", "day_ahead_times", "location", "ts")),
    "wind": ("region", _hour_means("actual_wind_mw")), "solar": ("region", _hour_means("actual_solar_mw")),
    "wind_forecast": ("region", _last("wind_forecast_mw", "renew_forecast", "region")),
    "solar_forecast": ("region", _last("solar_forecast_mw", "renew_forecast", "region")),
    **{m: ("station", _hour_weather(m)) for m in MEASURES.split(", ")},
}
_MEASURED = ["coast.value IS NOT NULL", "system_total.value IS NOT NULL", "realtime.value IS NOT NULL", "wind.value IS NOT NULL",
             "solar.value IS NOT NULL", *[f"coalesce({m}.measured, false)" for m in MEASURES.split(", ")]]
BEST_KNOWN_FEATURES = ("WITH " + WEATHER_HOURS + ", realtime_rows AS (SELECT location, CASE WHEN regexp_full_match(time, " + ISO
    + ") THEN try_cast(time AS TIMESTAMPTZ) END AS ts, spp FROM rt_prices WHERE lower(trim(market)) = 'real_time_15_min' AND NOT isnan(spp)"
    + "), day_ahead_times AS (SELECT *, CASE WHEN regexp_full_match(time, " + ISO + ") THEN try_cast(time AS TIMESTAMPTZ) END AS ts FROM da_prices), "
    + ", ".join(f"{name} AS ({sql})" for name, (_, sql) in _SOURCES.items()) + """
SELECT j.site_id, j.date, coast.value AS coast, system_total.value AS system_total, coalesce(realtime.value, day_ahead.value) AS lmp,
       j.price_location AS location, coalesce(wind.value, wind_forecast.value) AS actual_wind_mw,
       coalesce(solar.value, solar_forecast.value) AS actual_solar_mw, """
    + ", ".join(f"{m}.value AS {m}" for m in MEASURES.split(", ")) + "," + CALENDAR + ", 16 - "
    + " - ".join(f"CAST({m} AS INTEGER)" for m in _MEASURED) + """ AS fallbacks
FROM (SELECT *, unnest(generate_series(TIMESTAMP '2024-10-20', TIMESTAMP '2024-11-16 23:00:00', INTERVAL 1 HOUR)) AS date
      FROM sites WHERE region IS NOT NULL) j """
    + " ".join(f"LEFT JOIN {name} ON {name}.series = j.{key} AND {name}.date = j.date" for name, (key, _) in _SOURCES.items()))

STATEMENTS = {
    "daily_forecast_run": DAILY_FORECAST_RUN,
    "best_known_features": BEST_KNOWN_FEATURES,
    "forecast_feature_history": FORECAST_FEATURE_HISTORY,
    "restate_past_store": RESTATE_PAST_STORE,
    "refetch_ranges": REFETCH_RANGES,
    "feed_time_ranges": FEED_TIME_RANGES,
    "forecast_horizon_by_site": FORECAST_HORIZON_BY_SITE,
    "feature_coverage_report": FEATURE_COVERAGE_REPORT,
    "feature_table_past": past_table(),
    "feature_table_forecast": forecast_table(),
    "flatten_weather_hours": FLATTEN_WEATHER_HOURS,
    "localize_wall_time": LOCALIZE_WALL_TIME,
    "combine_date_time": COMBINE_DATE_TIME,
    "union_weather_requests": UNION_WEATHER_REQUESTS,
    "split_at_as_of": SPLIT_AT_AS_OF,
    "weather_feed": WEATHER_FEED_QUERY,
    "ingest_weather_docs": INGEST_WEATHER_DOCS,
    "first_n_per_series": FIRST_N_PER_SERIES,
    "last_n_per_series": LAST_N_PER_SERIES,
    "sort_by_time": SORT_BY_TIME,
    "fit_min_max": FIT_MIN_MAX,
    "rows_before_batch": ROWS_BEFORE_BATCH,
    "write_audit": WRITE_AUDIT,
    "refresh_stores": REFRESH_STORES,
    "restart_store_refresh": RESTART_STORE_REFRESH,
}
