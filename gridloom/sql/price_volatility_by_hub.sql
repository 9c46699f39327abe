-- Per hub and Chicago market day: sample standard deviation, minimum, maximum and count
-- of the non-null real-time prices of the hub's settlement points.
WITH parsed AS (
    SELECT hub,
           CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
                THEN try_cast(time AS TIMESTAMPTZ) END AS ts,
           CASE WHEN isnan(spp) THEN NULL ELSE spp END AS spp
    FROM rt_prices WHERE lower(trim(market)) = 'real_time_15_min'
)
SELECT hub, CAST(timezone('America/Chicago', ts) AS DATE) AS day,
       stddev_samp(spp) AS spp_stddev, min(spp) AS spp_min, max(spp) AS spp_max,
       count(*) AS n_prices
FROM parsed
WHERE ts IS NOT NULL AND spp IS NOT NULL AND hub IS NOT NULL
GROUP BY 1, 2
