-- Distinct parsed real-time interval starts with their hour.
SELECT DISTINCT timezone('UTC', ts) AS interval_start, date_trunc('hour', timezone('UTC', ts)) AS hour
FROM (SELECT try_cast(time AS TIMESTAMPTZ) AS ts FROM rt_prices
      WHERE regexp_full_match(time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
        AND lower(trim(market)) = 'real_time_15_min')
WHERE ts IS NOT NULL
