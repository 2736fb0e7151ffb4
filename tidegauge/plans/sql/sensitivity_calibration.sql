-- uses: banded_points
WITH tried AS (
    SELECT series_id, step / 20 AS multiplier, count(*) AS judged_periods,
           count(*) FILTER (
               NOT is_constant AND abs(value - center_band) > (step / 20 + 1e-12) * deviation
           ) AS alerts
    FROM banded_points, range(2, 101) t(step)
    WHERE value IS NOT NULL AND center_band IS NOT NULL
    GROUP BY series_id, step
)
SELECT series_id, judged_periods,
       min(multiplier) FILTER (20 * alerts <= judged_periods) AS k,
       arg_min(alerts, multiplier) FILTER (20 * alerts <= judged_periods) AS breaks
FROM tried
GROUP BY ALL
