-- Takes to_compare(line, period, value, size, better); gives the points that have a value, with
-- their momentum and their baseline comparison.
WITH averaged AS (
    SELECT *,
           row_number() OVER history AS ordinal,
           value - lag(value) OVER history AS previous_change,
           value - lag(value, size) OVER history AS seasonal_change,
           list(value) OVER (history ROWS 14 PRECEDING) AS last_15,
           if(ordinal >= 15, list_avg(last_15[13:15]), NULL) AS recent_average,
           if(ordinal >= 15, list_avg(last_15[1:12]), NULL) AS baseline_average
    FROM to_compare
    WHERE value IS NOT NULL
    WINDOW history AS (PARTITION BY line ORDER BY period)
)
SELECT * EXCLUDE (last_15),
       if(ordinal >= 15 AND list_unique(last_15) = 1, 0, recent_average - baseline_average)
           AS shift,
       if(ordinal < 15, NULL, greatest(
           1.5 * list_stddev_samp(last_15[1:12]), 0.05 * abs(baseline_average), 0.0001
       )) AS threshold,
       CASE WHEN ordinal < 15 THEN 'not_enough_history'
            WHEN abs(shift) <= threshold THEN 'no_shift'
            WHEN shift * better > 0 THEN 'positive_shift'
            ELSE 'negative_shift' END AS state,
       CASE state WHEN 'positive_shift' THEN 'opportunity'
                  WHEN 'negative_shift' THEN 'risk'
                  ELSE 'normal' END AS baseline_tone
FROM averaged
