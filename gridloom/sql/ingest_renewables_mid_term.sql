-- Newest vintage of each wind and solar forecast interval by 2024-11-12 20:30Z.
SELECT DISTINCT region, timezone('UTC', interval_start_utc) AS interval_start_utc,
       timezone('UTC', interval_end_utc) AS interval_end_utc,
       timezone('UTC', publish_time_utc) AS publish_time_utc,
       CASE WHEN isnan(wind_forecast_mw) THEN NULL ELSE wind_forecast_mw END AS wind_forecast_mw,
       CASE WHEN isnan(solar_forecast_mw) THEN NULL ELSE solar_forecast_mw END AS solar_forecast_mw
FROM renew_forecast
WHERE publish_time_utc <= TIMESTAMPTZ '2024-11-12 20:30:00+00'
QUALIFY publish_time_utc = max(publish_time_utc) OVER (PARTITION BY region, interval_start_utc)
