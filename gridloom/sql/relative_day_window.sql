-- Parsed real-time rows of 2024-11-11 and 2024-11-12, Chicago days (06:00Z to 06:00Z).
WITH p AS (
    SELECT try_cast(time AS TIMESTAMPTZ) AS ts, location, location_type, hub, market, spp
    FROM rt_prices
    WHERE regexp_full_match(time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
)
SELECT timezone('UTC', ts) AS interval_start, location, lower(trim(location_type)) AS location_type,
       hub, CASE WHEN isnan(spp) THEN NULL ELSE spp END AS spp
FROM p
WHERE ts IS NOT NULL AND lower(trim(market)) = 'real_time_15_min'
  AND ts >= TIMESTAMPTZ '2024-11-11 06:00:00+00' AND ts < TIMESTAMPTZ '2024-11-13 06:00:00+00'
