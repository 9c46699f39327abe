-- Hourly renewables actuals and forecast per region at 2024-11-12 20:30Z, tagged by kind.
WITH act AS (
    SELECT DISTINCT region, interval_start_utc,
           CASE WHEN isnan(actual_wind_mw) THEN NULL ELSE actual_wind_mw END AS wind,
           CASE WHEN isnan(actual_solar_mw) THEN NULL ELSE actual_solar_mw END AS solar
    FROM renew_actuals
    WHERE publish_time_utc <= TIMESTAMPTZ '2024-11-12 20:30:00+00'
      AND interval_start_utc >= TIMESTAMPTZ '2024-11-11 05:00:00+00'
      AND interval_start_utc < TIMESTAMPTZ '2024-11-13 05:00:00+00'
    QUALIFY publish_time_utc = max(publish_time_utc) OVER (PARTITION BY region, interval_start_utc)
), actual AS (
    SELECT region, date_trunc('hour', timezone('UTC', interval_start_utc)) AS date,
           avg(wind) AS wind_mw, avg(solar) AS solar_mw
    FROM act GROUP BY 1, 2
), fc AS (
    SELECT DISTINCT region, interval_start_utc,
           CASE WHEN isnan(wind_forecast_mw) THEN NULL ELSE wind_forecast_mw END AS wind,
           CASE WHEN isnan(solar_forecast_mw) THEN NULL ELSE solar_forecast_mw END AS solar
    FROM renew_forecast
    WHERE publish_time_utc <= TIMESTAMPTZ '2024-11-12 20:30:00+00'
      AND interval_start_utc >= TIMESTAMPTZ '2024-11-12 05:00:00+00'
      AND interval_start_utc < TIMESTAMPTZ '2024-11-20 05:00:00+00'
    QUALIFY publish_time_utc = max(publish_time_utc) OVER (PARTITION BY region, interval_start_utc)
), forecast AS (
    SELECT region, date_trunc('hour', timezone('UTC', interval_start_utc)) AS date,
           wind AS wind_mw, solar AS solar_mw
    FROM fc
    QUALIFY interval_start_utc = min(interval_start_utc)
        OVER (PARTITION BY region, date_trunc('hour', timezone('UTC', interval_start_utc)))
)
SELECT region, date, 'actual' AS kind, wind_mw, solar_mw FROM actual
WHERE wind_mw IS NOT NULL AND solar_mw IS NOT NULL
UNION ALL
SELECT region, date, 'forecast', wind_mw, solar_mw FROM forecast
WHERE wind_mw IS NOT NULL AND solar_mw IS NOT NULL
