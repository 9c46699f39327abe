-- Newest publication of each wind and solar actual by 2024-11-12 20:30Z.
SELECT DISTINCT region, timezone('UTC', interval_start_utc) AS interval_start_utc,
       timezone('UTC', publish_time_utc) AS publish_time_utc,
       CASE WHEN isnan(actual_wind_mw) THEN NULL ELSE actual_wind_mw END AS actual_wind_mw,
       CASE WHEN isnan(actual_solar_mw) THEN NULL ELSE actual_solar_mw END AS actual_solar_mw
FROM renew_actuals
WHERE publish_time_utc <= TIMESTAMPTZ '2024-11-12 20:30:00+00'
QUALIFY publish_time_utc = max(publish_time_utc) OVER (PARTITION BY region, interval_start_utc)
