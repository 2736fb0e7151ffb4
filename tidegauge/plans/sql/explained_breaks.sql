-- uses: banded_points, latest_known_event
SELECT series_id, period_start, value, signal, range_tone AS tone,
       event_id IS NOT NULL AS explained, event_id, event_label, months_since
FROM banded_points
LEFT JOIN (SELECT * FROM latest_known_event WHERE months_since <= 3)
    USING (series_id, period_start)
WHERE signal LIKE '%band'
