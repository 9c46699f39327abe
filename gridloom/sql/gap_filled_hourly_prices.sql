-- Hourly real-time price per location on the spine 2024-10-20 00:00Z to 2024-11-16 23:00Z,
-- observed mean, else last earlier, else first later.
WITH parsed AS (
    SELECT location,
           CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
                THEN try_cast(time AS TIMESTAMPTZ) END AS ts,
           CASE WHEN isnan(spp) THEN NULL ELSE spp END AS spp
    FROM rt_prices WHERE lower(trim(market)) = 'real_time_15_min'
), means AS (
    SELECT location, date_trunc('hour', timezone('UTC', ts)) AS date, avg(spp) AS spp_mean
    FROM parsed WHERE ts IS NOT NULL GROUP BY 1, 2
), spine AS (
    SELECT location, unnest(generate_series(TIMESTAMP '2024-10-20 00:00:00', TIMESTAMP '2024-11-16 23:00:00',
                                            INTERVAL 1 HOUR)) AS date
    FROM (SELECT DISTINCT location FROM means)
), placed AS (
    SELECT spine.location, spine.date, means.spp_mean
    FROM spine LEFT JOIN means ON spine.location = means.location AND spine.date = means.date
)
SELECT location, date,
       coalesce(last_value(spp_mean IGNORE NULLS) OVER (PARTITION BY location ORDER BY date
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(spp_mean IGNORE NULLS) OVER (PARTITION BY location ORDER BY date
                    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS price,
       spp_mean IS NULL AS filled
FROM placed
