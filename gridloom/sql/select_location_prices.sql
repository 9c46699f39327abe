-- Parsed real-time rows of the hub HB_GULF, compared exactly.
SELECT timezone('UTC', try_cast(time AS TIMESTAMPTZ)) AS interval_start,
       location,
       CASE WHEN isnan(spp) THEN NULL ELSE spp END AS spp,
       'REAL_TIME_15_MIN' AS market_name
FROM rt_prices
WHERE regexp_full_match(time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
  AND try_cast(time AS TIMESTAMPTZ) IS NOT NULL
  AND lower(trim(market)) = 'real_time_15_min'
  AND location = 'HB_GULF'
