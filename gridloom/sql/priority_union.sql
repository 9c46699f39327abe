-- Per location and hour the best-ranked price source at 2024-11-12 20:30Z: real-time hourly
-- means up to as_of, day-ahead prices delivered up to the Chicago day 2024-11-12, then the
-- newest day-ahead delivery day.
WITH rt AS (
    SELECT location, date_trunc('hour', timezone('UTC', ts)) AS date, avg(spp) AS lmp
    FROM (SELECT location,
                 CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
                      THEN try_cast(time AS TIMESTAMPTZ) END AS ts,
                 CASE WHEN isnan(spp) THEN NULL ELSE spp END AS spp
          FROM rt_prices WHERE lower(trim(market)) = 'real_time_15_min')
    WHERE ts IS NOT NULL
    GROUP BY 1, 2
    HAVING date_trunc('hour', timezone('UTC', ts)) <= TIMESTAMP '2024-11-12 20:30:00'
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
), ranked AS (
    SELECT location, date, lmp, 1 AS r FROM rt
    UNION ALL SELECT location, timezone('UTC', ts), spp, 2 FROM da
        WHERE delivery_date <= DATE '2024-11-12'
    UNION ALL SELECT location, timezone('UTC', ts), spp, 3 FROM da
        QUALIFY delivery_date = max(delivery_date) OVER (PARTITION BY location)
)
SELECT location, date, lmp, CAST(r AS INTEGER) AS rank
FROM ranked
QUALIFY r = min(r) OVER (PARTITION BY location, date)
