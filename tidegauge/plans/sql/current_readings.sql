-- The reading that counts for each series and period.
SELECT series_id, period_start, reading_id, if(isfinite(value), value, NULL) AS value,
       starting_base
FROM metric_readings
QUALIFY row_number() OVER (PARTITION BY series_id, period_start ORDER BY reading_id DESC) = 1
