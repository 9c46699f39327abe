-- Newest load forecast per area and interval among vintages published by 2024-11-12 20:30Z.
SELECT DISTINCT area,
       timezone('UTC', interval_start_utc) AS interval_start_utc,
       timezone('UTC', publish_time_utc) AS publish_time_utc,
       CASE WHEN isnan(coast) THEN NULL ELSE coast END AS coast,
       CASE WHEN isnan(system_total) THEN NULL ELSE system_total END AS system_total,
       CASE WHEN isnan(north) THEN NULL ELSE north END AS north
FROM load_forecast
WHERE publish_time_utc <= TIMESTAMPTZ '2024-11-12 20:30:00+00'
QUALIFY publish_time_utc = max(publish_time_utc) OVER (PARTITION BY area, interval_start_utc)
