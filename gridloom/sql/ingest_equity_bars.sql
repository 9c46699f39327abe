-- Bars whose New York wall-clock time lies in [2024-11-04 00:00, 2024-11-12 00:00].
SELECT DISTINCT ticker, timezone('UTC', bar_time) AS bar_time,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close, volume
FROM equity_bars
WHERE timezone('America/New_York', bar_time) BETWEEN TIMESTAMP '2024-11-04 00:00:00'
                                                 AND TIMESTAMP '2024-11-12 00:00:00'
