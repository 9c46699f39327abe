-- Hourly mean real-time price per location over every parsed row.
WITH parsed AS (
    SELECT location,
           CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
                THEN try_cast(time AS TIMESTAMPTZ) END AS ts,
           CASE WHEN isnan(spp) THEN NULL ELSE spp END AS spp
    FROM rt_prices
    WHERE lower(trim(market)) = 'real_time_15_min'
)
SELECT location,
       date_trunc('hour', timezone('UTC', ts)) AS hour,
       avg(spp) AS spp_mean,
       count(*) AS n_rows
FROM parsed
WHERE ts IS NOT NULL
GROUP BY 1, 2
