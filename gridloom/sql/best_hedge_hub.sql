-- Per location that is no hub, the hub with the most similar hourly price.
WITH parsed AS (
    SELECT location, lower(trim(location_type)) AS location_type,
           CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
                THEN try_cast(time AS TIMESTAMPTZ) END AS ts,
           CASE WHEN isnan(spp) THEN NULL ELSE spp END AS spp
    FROM rt_prices
    WHERE lower(trim(market)) = 'real_time_15_min'
), hourly AS (
    SELECT location, date_trunc('hour', timezone('UTC', ts)) AS hour, avg(spp) AS price
    FROM parsed WHERE ts IS NOT NULL GROUP BY 1, 2 HAVING avg(spp) IS NOT NULL
), hubs AS (
    SELECT DISTINCT location FROM parsed WHERE ts IS NOT NULL AND location_type = 'trading hub'
), pairs AS (
    SELECT p.location, h.location AS hub, count(*) AS hours, corr(p.price, h.price) AS correlation,
           covar_pop(p.price, h.price) / var_pop(h.price) AS hedge_ratio
    FROM hourly p JOIN hourly h USING (hour)
    WHERE p.location NOT IN (FROM hubs) AND h.location IN (FROM hubs)
    GROUP BY 1, 2
    HAVING count(*) >= 168 AND max(p.price) - min(p.price) >= 0.000001 AND max(h.price) - min(h.price) >= 0.000001
), close AS (
    SELECT * FROM pairs QUALIFY correlation >= max(correlation) OVER (PARTITION BY location) - 1e-9
)
SELECT * FROM close QUALIFY row_number() OVER (PARTITION BY location ORDER BY hub) = 1
