-- Per site and hour: newest load (as of 2024-11-12 20:30Z) by area, hourly real-time mean by
-- price location and hourly renewables actuals by region, inner-joined.
WITH load AS (
    SELECT DISTINCT area, timezone('UTC', interval_start_utc) AS date,
           CASE WHEN isnan(coast) THEN NULL ELSE coast END AS coast
    FROM load_forecast
    WHERE publish_time_utc <= TIMESTAMPTZ '2024-11-12 20:30:00+00'
    QUALIFY publish_time_utc = max(publish_time_utc) OVER (PARTITION BY area, interval_start_utc)
), parsed AS (
    SELECT location,
           CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
                THEN try_cast(time AS TIMESTAMPTZ) END AS ts,
           CASE WHEN isnan(spp) THEN NULL ELSE spp END AS spp
    FROM rt_prices WHERE lower(trim(market)) = 'real_time_15_min'
), price AS (
    SELECT location, date_trunc('hour', timezone('UTC', ts)) AS date, avg(spp) AS spp_mean
    FROM parsed WHERE ts IS NOT NULL GROUP BY 1, 2
), act AS (
    SELECT DISTINCT region, interval_start_utc,
           CASE WHEN isnan(actual_wind_mw) THEN NULL ELSE actual_wind_mw END AS wind,
           CASE WHEN isnan(actual_solar_mw) THEN NULL ELSE actual_solar_mw END AS solar
    FROM renew_actuals
    WHERE publish_time_utc <= TIMESTAMPTZ '2024-11-12 20:30:00+00'
      AND interval_start_utc >= TIMESTAMPTZ '2024-11-11 05:00:00+00'
      AND interval_start_utc < TIMESTAMPTZ '2024-11-13 05:00:00+00'
    QUALIFY publish_time_utc = max(publish_time_utc) OVER (PARTITION BY region, interval_start_utc)
), renew AS (
    SELECT region, date, w AS actual_wind_mw FROM (
        SELECT region, date_trunc('hour', timezone('UTC', interval_start_utc)) AS date,
               avg(wind) AS w, avg(solar) AS s
        FROM act GROUP BY 1, 2)
    WHERE w IS NOT NULL AND s IS NOT NULL
)
SELECT s.site_id, l.date, l.coast, p.spp_mean, r.actual_wind_mw
FROM sites s
JOIN load l ON l.area = s.area
JOIN price p ON p.location = s.price_location AND p.date = l.date
JOIN renew r ON r.region = s.region AND r.date = l.date
