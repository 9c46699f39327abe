-- Hourly coast and system load per area from the newest vintage at 2024-11-12 20:30Z,
-- Chicago days 2024-11-11 to 2024-11-16 (06:00Z bounds), split at as_of.
WITH latest AS (
    SELECT DISTINCT area, interval_start_utc,
           CASE WHEN isnan(coast) THEN NULL ELSE coast END AS coast,
           CASE WHEN isnan(system_total) THEN NULL ELSE system_total END AS system_total
    FROM load_forecast
    WHERE publish_time_utc <= TIMESTAMPTZ '2024-11-12 20:30:00+00'
      AND interval_start_utc >= TIMESTAMPTZ '2024-11-11 06:00:00+00'
      AND interval_start_utc < TIMESTAMPTZ '2024-11-17 06:00:00+00'
    QUALIFY publish_time_utc = max(publish_time_utc) OVER (PARTITION BY area, interval_start_utc)
)
SELECT area, date_trunc('hour', timezone('UTC', interval_start_utc)) AS date, coast, system_total,
       date_trunc('hour', timezone('UTC', interval_start_utc)) <= TIMESTAMP '2024-11-12 20:30:00' AS is_past
FROM latest
WHERE coast IS NOT NULL AND system_total IS NOT NULL
