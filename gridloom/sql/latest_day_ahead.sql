-- Per location, the day-ahead prices of its newest delivery day published by 2024-11-12 20:30Z.
WITH p AS (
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
)
SELECT location, delivery_date, timezone('UTC', ts) AS date, spp AS lmp
FROM da
QUALIFY delivery_date = max(delivery_date) OVER (PARTITION BY location)
