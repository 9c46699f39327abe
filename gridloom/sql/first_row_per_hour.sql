-- The earliest newest-vintage forecast row (as of 2024-11-12 20:30Z) per region and hour.
WITH latest AS (
    SELECT DISTINCT region, interval_start_utc,
           CASE WHEN isnan(wind_forecast_mw) THEN NULL ELSE wind_forecast_mw END AS wind_forecast_mw,
           CASE WHEN isnan(solar_forecast_mw) THEN NULL ELSE solar_forecast_mw END AS solar_forecast_mw
    FROM renew_forecast
    WHERE publish_time_utc <= TIMESTAMPTZ '2024-11-12 20:30:00+00'
    QUALIFY publish_time_utc = max(publish_time_utc) OVER (PARTITION BY region, interval_start_utc)
)
SELECT region, date_trunc('hour', timezone('UTC', interval_start_utc)) AS hour,
       timezone('UTC', interval_start_utc) AS interval_start_utc, wind_forecast_mw, solar_forecast_mw
FROM latest
QUALIFY interval_start_utc = min(interval_start_utc)
    OVER (PARTITION BY region, date_trunc('hour', timezone('UTC', interval_start_utc)))
