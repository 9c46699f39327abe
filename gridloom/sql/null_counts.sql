-- Missing values per column of the raw real-time feed; NaN prices count as missing.
SELECT 'time' AS column_name, count(*) FILTER (WHERE time IS NULL) AS missing, count(*) AS rows FROM rt_prices
UNION ALL SELECT 'location', count(*) FILTER (WHERE location IS NULL), count(*) FROM rt_prices
UNION ALL SELECT 'location_type', count(*) FILTER (WHERE location_type IS NULL), count(*) FROM rt_prices
UNION ALL SELECT 'hub', count(*) FILTER (WHERE hub IS NULL), count(*) FROM rt_prices
UNION ALL SELECT 'market', count(*) FILTER (WHERE market IS NULL), count(*) FROM rt_prices
UNION ALL SELECT 'spp', count(*) FILTER (WHERE spp IS NULL OR isnan(spp)), count(*) FROM rt_prices
