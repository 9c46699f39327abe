-- One forecast row per region and hour from the newest vintage by 2024-11-12 20:30Z, eight
-- fixed UTC-05:00 days from 2024-11-12 (05:00Z bounds); the earliest interval of the hour wins.
WITH latest AS (
    SELECT DISTINCT region, interval_start_utc,
           CASE WHEN isnan(wind_forecast_mw) THEN NULL ELSE wind_forecast_mw END AS wind,
           CASE WHEN isnan(solar_forecast_mw) THEN NULL ELSE solar_forecast_mw END AS solar
    FROM renew_forecast
    WHERE publish_time_utc <= TIMESTAMPTZ '2024-11-12 20:30:00+00'
      AND interval_start_utc >= TIMESTAMPTZ '2024-11-12 05:00:00+00'
      AND interval_start_utc < TIMESTAMPTZ '2024-11-20 05:00:00+00'
    QUALIFY publish_time_utc = max(publish_time_utc) OVER (PARTITION BY region, interval_start_utc)
), picked AS (
    SELECT region, date_trunc('hour', timezone('UTC', interval_start_utc)) AS date,
           wind AS wind_forecast_mw, solar AS solar_forecast_mw
    FROM latest
    QUALIFY interval_start_utc = min(interval_start_utc)
        OVER (PARTITION BY region, date_trunc('hour', timezone('UTC', interval_start_utc)))
)
SELECT * FROM picked WHERE wind_forecast_mw IS NOT NULL AND solar_forecast_mw IS NOT NULL
