-- Per daily run and area, the month's highest load so far and the highest still expected.
WITH runs AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-10-22 20:30:00', TIMESTAMP '2024-11-15 20:30:00', INTERVAL 1 DAY)) AS as_of
), vintages AS (
    SELECT DISTINCT area, timezone('UTC', interval_start_utc) AS hour, timezone('UTC', publish_time_utc) AS published, system_total AS load
    FROM load_forecast WHERE system_total IS NOT NULL AND NOT isnan(system_total)
), known AS (
    SELECT as_of, area, hour, load
    FROM runs JOIN vintages ON published <= as_of
        AND date_trunc('month', timezone('America/Chicago', timezone('UTC', hour))) = date_trunc('month', timezone('America/Chicago', timezone('UTC', as_of)))
    QUALIFY row_number() OVER (PARTITION BY as_of, area, hour ORDER BY published DESC) = 1
), peaks AS (
    SELECT *, max(load) FILTER (hour <= as_of) OVER run AS peak_so_far, max(load) FILTER (hour > as_of) OVER run AS expected_peak
    FROM known WINDOW run AS (PARTITION BY as_of, area)
)
SELECT as_of, area, peak_so_far, expected_peak, min(hour) FILTER (hour > as_of AND load = expected_peak) AS expected_hour,
       expected_peak IS NOT NULL AND (peak_so_far IS NULL OR peak_so_far < expected_peak) AS is_alert
FROM peaks GROUP BY ALL
