-- Hourly mean wind and solar actuals per region, newest publication by 2024-11-12 20:30Z,
-- fixed UTC-05:00 days 2024-11-11 and 2024-11-12 (05:00Z bounds); complete hours only.
WITH latest AS (
    SELECT DISTINCT region, interval_start_utc,
           CASE WHEN isnan(actual_wind_mw) THEN NULL ELSE actual_wind_mw END AS wind,
           CASE WHEN isnan(actual_solar_mw) THEN NULL ELSE actual_solar_mw END AS solar
    FROM renew_actuals
    WHERE publish_time_utc <= TIMESTAMPTZ '2024-11-12 20:30:00+00'
      AND interval_start_utc >= TIMESTAMPTZ '2024-11-11 05:00:00+00'
      AND interval_start_utc < TIMESTAMPTZ '2024-11-13 05:00:00+00'
    QUALIFY publish_time_utc = max(publish_time_utc) OVER (PARTITION BY region, interval_start_utc)
)
SELECT region, date, actual_wind_mw, actual_solar_mw
FROM (SELECT region, date_trunc('hour', timezone('UTC', interval_start_utc)) AS date,
             avg(wind) AS actual_wind_mw, avg(solar) AS actual_solar_mw
      FROM latest GROUP BY 1, 2)
WHERE actual_wind_mw IS NOT NULL AND actual_solar_mw IS NOT NULL
