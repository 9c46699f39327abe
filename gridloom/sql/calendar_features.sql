-- Calendar columns of every load forecast hour on the fixed UTC-05:00 clock.
WITH h AS (
    SELECT DISTINCT timezone('UTC', interval_start_utc) AS date FROM load_forecast
), w AS (
    SELECT date, date - INTERVAL 5 HOUR AS wall FROM h
)
SELECT date,
       CAST(year(wall) AS INTEGER) AS year,
       CAST(month(wall) AS INTEGER) AS month,
       CAST(day(wall) AS INTEGER) AS day,
       CAST(isodow(wall) - 1 AS INTEGER) AS dayofweek,
       CAST(hour(wall) AS INTEGER) AS hour,
       CAST(CASE WHEN isodow(wall) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       sin(2 * pi() * hour(wall) / 24) AS hour_sin
FROM w
