-- Real-time hours above three times the location's previous Chicago-day median hourly mean.
WITH parsed AS (
    SELECT location,
           CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
                THEN try_cast(time AS TIMESTAMPTZ) END AS ts,
           CASE WHEN isnan(spp) THEN NULL ELSE spp END AS spp
    FROM rt_prices WHERE lower(trim(market)) = 'real_time_15_min'
), hourly AS (
    SELECT location, date_trunc('hour', timezone('UTC', ts)) AS hour, avg(spp) AS spp_mean
    FROM parsed WHERE ts IS NOT NULL GROUP BY 1, 2
), with_day AS (
    SELECT *, CAST(timezone('America/Chicago', timezone('UTC', hour)) AS DATE) AS day
    FROM hourly WHERE spp_mean IS NOT NULL
), medians AS (
    SELECT location, day + 1 AS day, median(spp_mean) AS prior_day_median
    FROM with_day GROUP BY location, day
)
SELECT h.location, h.hour, h.spp_mean, m.prior_day_median, h.spp_mean / m.prior_day_median AS ratio
FROM with_day h JOIN medians m USING (location, day)
WHERE m.prior_day_median > 0 AND h.spp_mean > 3.0 * m.prior_day_median
