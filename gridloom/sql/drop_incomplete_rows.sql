-- Newest load forecast rows (as of 2024-11-12 20:30Z) with every selected value present.
WITH latest AS (
    SELECT DISTINCT area, interval_start_utc,
           CASE WHEN isnan(coast) THEN NULL ELSE coast END AS coast,
           CASE WHEN isnan(system_total) THEN NULL ELSE system_total END AS system_total,
           CASE WHEN isnan(north) THEN NULL ELSE north END AS north
    FROM load_forecast
    WHERE publish_time_utc <= TIMESTAMPTZ '2024-11-12 20:30:00+00'
    QUALIFY publish_time_utc = max(publish_time_utc) OVER (PARTITION BY area, interval_start_utc)
)
SELECT area, timezone('UTC', interval_start_utc) AS interval_start_utc, coast, system_total, north
FROM latest
WHERE interval_start_utc IS NOT NULL AND area IS NOT NULL AND coast IS NOT NULL
  AND system_total IS NOT NULL AND north IS NOT NULL
