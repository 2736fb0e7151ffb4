-- uses: points
SELECT series_id, period_start, event_id, e.label AS event_label,
       date_trunc('month', e.event_month)::DATE AS event_month,
       date_diff('month', e.event_month, period_start)::INT AS months_since
FROM points p
LEFT JOIN known_events e
       ON e.board_id = p.board_id AND date_trunc('month', e.event_month) <= period_start
QUALIFY row_number() OVER (
    PARTITION BY series_id, period_start ORDER BY months_since, event_id DESC
) = 1
