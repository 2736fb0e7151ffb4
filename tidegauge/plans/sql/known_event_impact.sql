-- uses: current_readings
WITH near AS (
    SELECT event_id, series_id, direction, date_diff('month', event_month, period_start) AS months,
           if(months BETWEEN -12 AND -1, value, NULL) AS earlier,
           if(months BETWEEN 0 AND 3, value, NULL) AS later
    FROM known_events
    JOIN metric_series USING (board_id)
    LEFT JOIN current_readings USING (series_id)
)
SELECT event_id, series_id, count(earlier) AS before_periods, count(later) AS after_periods,
       avg(earlier) AS before_average, avg(later) AS after_average,
       (after_average - before_average) * (count(DISTINCT coalesce(earlier, later)) > 1)::INT
           AS change,
       CASE WHEN change = 0 THEN 'normal'
            WHEN (change > 0) = (direction IS NOT DISTINCT FROM 'lower') THEN 'risk'
            WHEN change IS NOT NULL THEN 'opportunity' END AS tone
FROM near
GROUP BY event_id, series_id, direction
