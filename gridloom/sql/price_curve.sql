-- Best available hourly price per location at 2024-11-12 20:30Z: real-time mean over the
-- Chicago days 2024-11-11 and 2024-11-12 up to as_of, else that day's day-ahead price,
-- else the location's newest day-ahead delivery day.
WITH rt AS (
    SELECT location, date_trunc('hour', timezone('UTC', ts)) AS date, avg(spp) AS lmp
    FROM (SELECT location,
                 CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
                      THEN try_cast(time AS TIMESTAMPTZ) END AS ts,
                 CASE WHEN isnan(spp) THEN NULL ELSE spp END AS spp
          FROM rt_prices WHERE lower(trim(market)) = 'real_time_15_min')
    WHERE ts IS NOT NULL AND ts <= TIMESTAMPTZ '2024-11-12 20:30:00+00'
      AND ts >= TIMESTAMPTZ '2024-11-11 06:00:00+00' AND ts < TIMESTAMPTZ '2024-11-13 06:00:00+00'
    GROUP BY 1, 2
), p AS (
    SELECT location,
           CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
                THEN try_cast(time AS TIMESTAMPTZ) END AS ts,
           delivery_date, publish_time_utc,
           CASE WHEN isnan(spp) THEN NULL ELSE spp END AS spp
    FROM da_prices
    WHERE publish_time_utc <= TIMESTAMPTZ '2024-11-12 20:30:00+00'
), da AS (
    SELECT DISTINCT location, ts, delivery_date, spp
    FROM p WHERE ts IS NOT NULL
    QUALIFY publish_time_utc = max(publish_time_utc) OVER (PARTITION BY location, ts)
), today AS (
    SELECT location, date_trunc('hour', timezone('UTC', ts)) AS date, spp AS lmp
    FROM da WHERE delivery_date = DATE '2024-11-12'
), newest AS (
    SELECT location, date_trunc('hour', timezone('UTC', ts)) AS date, spp AS lmp
    FROM da QUALIFY delivery_date = max(delivery_date) OVER (PARTITION BY location)
), ranked AS (
    SELECT location, date, lmp, 1 AS r FROM rt
    UNION ALL SELECT location, date, lmp, 2 FROM today
    UNION ALL SELECT location, date, lmp, 3 FROM newest
)
SELECT location, date, lmp,
       CASE r WHEN 1 THEN 'realtime' WHEN 2 THEN 'day_ahead' ELSE 'day_ahead_latest' END AS source,
       date <= TIMESTAMP '2024-11-12 20:30:00' AS is_past
FROM ranked
QUALIFY r = min(r) OVER (PARTITION BY location, date)
