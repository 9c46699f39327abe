-- Best profit of a battery of four charges per location and market day: b0 to b4 are
-- the best profits with that many charges held after the day's first i hours.
WITH RECURSIVE parsed AS (
    SELECT location, lower(trim(location_type)) AS location_type,
           CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
                THEN try_cast(time AS TIMESTAMPTZ) END AS ts,
           CASE WHEN isnan(spp) THEN NULL ELSE spp END AS spp
    FROM rt_prices
    WHERE lower(trim(market)) = 'real_time_15_min'
), hourly AS (
    SELECT location, date_trunc('hour', timezone('UTC', ts)) AS hour, avg(spp) AS price
    FROM parsed WHERE ts IS NOT NULL GROUP BY 1, 2 HAVING avg(spp) IS NOT NULL
), numbered AS (
    SELECT location, CAST(timezone('America/Chicago', timezone('UTC', hour)) AS DATE) AS market_day, price,
           row_number() OVER (PARTITION BY location, market_day ORDER BY hour) AS i,
           count(*) OVER (PARTITION BY location, market_day) AS hours
    FROM hourly
), best AS (
    SELECT location, market_day, hours, CAST(0 AS BIGINT) AS i, CAST(0 AS DOUBLE) AS b0, CAST('-inf' AS DOUBLE) AS b1,
           CAST('-inf' AS DOUBLE) AS b2, CAST('-inf' AS DOUBLE) AS b3, CAST('-inf' AS DOUBLE) AS b4
    FROM numbered WHERE i = 1
    UNION ALL
    SELECT b.location, b.market_day, b.hours, n.i, greatest(b0, b1 + 0.85 * price), greatest(b1, b0 - price, b2 + 0.85 * price),
           greatest(b2, b1 - price, b3 + 0.85 * price), greatest(b3, b2 - price, b4 + 0.85 * price), greatest(b4, b3 - price)
    FROM best b JOIN numbered n ON n.location = b.location AND n.market_day = b.market_day AND n.i = b.i + 1
)
SELECT location, market_day, hours, greatest(b0, b1, b2, b3, b4) AS best_profit FROM best WHERE i = hours
