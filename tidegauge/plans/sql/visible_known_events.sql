-- uses: points
WITH marked AS (
    SELECT series_id, event_id, date_trunc('month', e.event_month)::DATE AS event_month, e.label,
           min(period_start) AS marker_period
    FROM points JOIN known_events e USING (board_id)
    WHERE visible AND date_diff('month', e.event_month, period_start) = 0
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY event_month, event_id)::INT AS place
FROM marked
