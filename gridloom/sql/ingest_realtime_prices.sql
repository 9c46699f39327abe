-- Every parsed real-time row with its type case-folded and NaN as null.
SELECT timezone('UTC', try_cast(time AS TIMESTAMPTZ)) AS interval_start,
       location,
       lower(trim(location_type)) AS location_type,
       hub,
       CASE WHEN isnan(spp) THEN NULL ELSE spp END AS spp
FROM rt_prices
WHERE regexp_full_match(time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
  AND try_cast(time AS TIMESTAMPTZ) IS NOT NULL
  AND lower(trim(market)) = 'real_time_15_min'
