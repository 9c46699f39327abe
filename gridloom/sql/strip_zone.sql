-- Distinct equity bars with their New York wall-clock time.
SELECT DISTINCT ticker, timezone('UTC', bar_time) AS bar_time, timezone('America/New_York', bar_time) AS wall
FROM equity_bars
