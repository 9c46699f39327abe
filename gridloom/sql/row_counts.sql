-- Rows and distinct series per raw table.
SELECT 'rt_prices' AS table_name, count(*) AS rows, count(DISTINCT location) AS series FROM rt_prices
UNION ALL SELECT 'da_prices', count(*), count(DISTINCT location) FROM da_prices
UNION ALL SELECT 'load_forecast', count(*), count(DISTINCT area) FROM load_forecast
UNION ALL SELECT 'renew_actuals', count(*), count(DISTINCT region) FROM renew_actuals
UNION ALL SELECT 'renew_forecast', count(*), count(DISTINCT region) FROM renew_forecast
UNION ALL SELECT 'weather_docs', count(*), count(DISTINCT station) FROM weather_docs
UNION ALL SELECT 'equity_bars', count(*), count(DISTINCT ticker) FROM equity_bars
UNION ALL SELECT 'sites', count(*), count(DISTINCT site_id) FROM sites
