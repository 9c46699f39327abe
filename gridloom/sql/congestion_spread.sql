-- Hourly real-time mean of each settlement point minus its trading hub's hourly mean.
WITH parsed AS (
    SELECT location, hub,
           CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
                THEN try_cast(time AS TIMESTAMPTZ) END AS ts,
           CASE WHEN isnan(spp) THEN NULL ELSE spp END AS spp
    FROM rt_prices WHERE lower(trim(market)) = 'real_time_15_min'
), hourly AS (
    SELECT location, hub, date_trunc('hour', timezone('UTC', ts)) AS hour, avg(spp) AS node_mean
    FROM parsed WHERE ts IS NOT NULL AND hub IS NOT NULL GROUP BY 1, 2, 3
)
SELECT n.location, n.hub, n.hour, n.node_mean, h.node_mean AS hub_mean,
       n.node_mean - h.node_mean AS spread
FROM hourly n JOIN hourly h ON h.location = h.hub AND h.hub = n.hub AND h.hour = n.hour
WHERE n.location <> n.hub
