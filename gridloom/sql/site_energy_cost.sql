-- Daily cost per site: planned load at day-ahead prices, the rest at real-time prices.
WITH rt AS (
    SELECT location, date_trunc('hour', timezone('UTC', ts)) AS date, avg(spp) AS rt
    FROM (SELECT location,
                 CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
                      THEN try_cast(time AS TIMESTAMPTZ) END AS ts,
                 CASE WHEN isnan(spp) THEN NULL ELSE spp END AS spp
          FROM rt_prices WHERE lower(trim(market)) = 'real_time_15_min')
    WHERE ts IS NOT NULL GROUP BY 1, 2
), da AS (
    SELECT DISTINCT location, timezone('UTC', try_cast(time AS TIMESTAMPTZ)) AS date, CASE WHEN isnan(spp) THEN NULL ELSE spp END AS da
    FROM da_prices
    QUALIFY publish_time_utc = max(publish_time_utc) OVER (PARTITION BY location, try_cast(time AS TIMESTAMPTZ))
), vintages AS (
    SELECT DISTINCT area, timezone('UTC', interval_start_utc) AS date, publish_time_utc,
           CAST(timezone('America/Chicago', interval_start_utc) AS DATE) AS market_day,
           CASE WHEN isnan(coast) THEN NULL ELSE coast END AS coast
    FROM load_forecast
), final AS (
    SELECT * FROM vintages QUALIFY publish_time_utc = max(publish_time_utc) OVER (PARTITION BY area, date)
), plan AS (
    SELECT * FROM vintages WHERE publish_time_utc < timezone('America/Chicago', CAST(market_day AS TIMESTAMP))
    QUALIFY publish_time_utc = max(publish_time_utc) OVER (PARTITION BY area, date)
)
SELECT s.site_id, final.market_day, count(*) AS hours, sum(plan.coast) AS planned_mwh, sum(final.coast) AS actual_mwh,
       sum(plan.coast * da + (final.coast - plan.coast) * rt) AS cost, sum(final.coast * rt) AS spot_cost
FROM sites s JOIN final ON final.area = s.area JOIN plan ON plan.area = s.area AND plan.date = final.date
JOIN da ON da.location = s.price_location AND da.date = final.date JOIN rt ON rt.location = s.price_location AND rt.date = final.date
WHERE plan.coast IS NOT NULL AND final.coast IS NOT NULL AND da IS NOT NULL AND rt IS NOT NULL
GROUP BY ALL
