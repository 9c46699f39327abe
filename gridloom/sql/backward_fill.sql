-- Next observed close carried backward per ticker on the hourly spine.
WITH spine AS (
    SELECT ticker, unnest(generate_series(TIMESTAMP '2024-11-04 00:00:00', TIMESTAMP '2024-11-12 00:00:00',
                                          INTERVAL 1 HOUR)) AS date
    FROM (SELECT DISTINCT ticker FROM equity_bars)
), bars AS (
    SELECT ticker, date, close FROM (
        SELECT DISTINCT ticker, bar_time, date_trunc('hour', timezone('America/New_York', bar_time)) AS date,
               CASE WHEN isnan(close) THEN NULL ELSE close END AS close
        FROM equity_bars)
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY bar_time) = 1
), placed AS (
    SELECT spine.ticker, spine.date, bars.close
    FROM spine LEFT JOIN bars ON spine.ticker = bars.ticker AND spine.date = bars.date
)
SELECT ticker, date,
       first_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date
           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS close_bfill
FROM placed
