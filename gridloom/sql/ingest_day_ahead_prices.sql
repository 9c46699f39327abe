-- Day-ahead prices published by 2024-11-12 20:30Z, newest publication per location and hour.
WITH p AS (
    SELECT location,
           CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
                THEN try_cast(time AS TIMESTAMPTZ) END AS ts,
           delivery_date, publish_time_utc,
           CASE WHEN isnan(spp) THEN NULL ELSE spp END AS spp
    FROM da_prices
    WHERE publish_time_utc <= TIMESTAMPTZ '2024-11-12 20:30:00+00'
)
SELECT DISTINCT location, timezone('UTC', ts) AS interval_start, delivery_date,
       timezone('UTC', publish_time_utc) AS publish_time_utc, spp
FROM p
WHERE ts IS NOT NULL
QUALIFY publish_time_utc = max(publish_time_utc) OVER (PARTITION BY location, ts)
