-- uses: points, banded_points
WITH first_readings AS (
    SELECT series_id, period_start, if(isfinite(value), value, NULL) AS value
    FROM metric_readings
    QUALIFY row_number() OVER (PARTITION BY series_id, period_start ORDER BY reading_id) = 1
), to_band AS (
    SELECT f.*, line, period, size, 1.25 AS k, 0 AS tolerance
    FROM first_readings f JOIN points USING (series_id, period_start)
)
SELECT series_id, period_start, f.value AS first_value, c.value AS current_value,
       f.signal AS first_signal, c.signal AS current_signal
FROM {banded} f JOIN banded_points c USING (series_id, period_start)
WHERE f.signal != c.signal
