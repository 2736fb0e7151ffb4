-- Takes to_band(line, period, value, size, k, tolerance); adds the bands and the signal.
-- A value exactly on a band is inside it, whichever way the last bit of the deviation falls.
WITH stats AS (
    SELECT *,
           count(value) OVER w >= greatest(3, size // 2) AS is_warm,
           min(value) OVER w = max(value) OVER w AS is_constant,
           if(is_warm, avg(value) OVER w, NULL) AS center_band,
           if(is_constant, 0, stddev_samp(value) OVER w) AS deviation
    FROM to_band
    WINDOW w AS (PARTITION BY line ORDER BY period ROWS size - 1 PRECEDING)
)
SELECT *,
       center_band + k * deviation AS upper_band,
       center_band - k * deviation AS lower_band,
       CASE WHEN NOT is_warm THEN 'warming_up'
            WHEN is_constant THEN 'normal'
            WHEN value > upper_band + tolerance + 1e-12 * deviation THEN 'above_band'
            WHEN value < lower_band - tolerance - 1e-12 * deviation THEN 'below_band'
            ELSE 'normal' END AS signal
FROM stats
