-- Real-time time texts and weather wall texts as hourly instants: an offset or Z keeps
-- its instant, naive text is read as UTC, text that does not parse gives null.
WITH texts AS (
    SELECT 'rt' AS feed, time AS source_time FROM rt_prices
    UNION ALL
    SELECT 'weather', day_text || ' ' || hour_text FROM (
        WITH docs AS (
            SELECT CAST(payload AS JSON) AS j FROM weather_docs
            WHERE json_valid(payload) AND json_type(CAST(payload AS JSON)) = 'OBJECT'
              AND json_type(CAST(payload AS JSON), '$.days') = 'ARRAY'
        ), days AS (
            SELECT unnest(from_json(j -> '$.days', '["JSON"]')) AS d FROM docs
        )
        SELECT d ->> '$.datetime' AS day_text,
               unnest(from_json(d -> '$.hours', '["JSON"]')) ->> '$.datetime' AS hour_text
        FROM days WHERE json_type(d, '$.hours') = 'ARRAY')
)
SELECT feed, source_time,
       date_trunc('hour', CASE WHEN regexp_matches(source_time, '(Z|[+-]\d{2}:?\d{2})$')
                               THEN timezone('UTC', try_cast(source_time AS TIMESTAMPTZ))
                               ELSE try_cast(source_time AS TIMESTAMP) END) AS date
FROM texts
