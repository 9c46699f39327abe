-- Each raw real-time time text parsed on its own.
WITH p AS (
    SELECT time AS raw, location,
           CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
                THEN timezone('UTC', try_cast(time AS TIMESTAMPTZ)) END AS parsed
    FROM rt_prices
)
SELECT raw, location, parsed, parsed IS NOT NULL AS ok FROM p
