-- Coast load vintages against the newest published value of the same area and hour,
-- grouped by whole days from publication to the interval start.
WITH rows AS (
    SELECT DISTINCT area, interval_start_utc, publish_time_utc,
           CASE WHEN isnan(coast) THEN NULL ELSE coast END AS coast
    FROM load_forecast
), final AS (
    SELECT area, interval_start_utc, publish_time_utc AS final_published, coast AS final
    FROM rows
    QUALIFY row_number() OVER (PARTITION BY area, interval_start_utc
                               ORDER BY publish_time_utc DESC, coast DESC NULLS LAST) = 1
), compared AS (
    SELECT r.area,
           CAST(floor((epoch(r.interval_start_utc) - epoch(r.publish_time_utc)) / 86400) AS INTEGER)
               AS lead_days,
           abs(r.coast - f.final) AS abs_err, f.final
    FROM rows r JOIN final f USING (area, interval_start_utc)
    WHERE r.publish_time_utc < f.final_published AND r.coast IS NOT NULL AND f.final IS NOT NULL
)
SELECT area, lead_days, count(*) AS vintages, avg(abs_err) AS mae,
       avg(CASE WHEN final <> 0 THEN abs_err / abs(final) END) AS mape
FROM compared GROUP BY 1, 2
