-- Every wall-clock hour from 2024-11-04 00:00 to 2024-11-12 00:00 per ticker.
SELECT ticker, unnest(generate_series(TIMESTAMP '2024-11-04 00:00:00', TIMESTAMP '2024-11-12 00:00:00',
                                      INTERVAL 1 HOUR)) AS date
FROM (SELECT DISTINCT ticker FROM equity_bars)
