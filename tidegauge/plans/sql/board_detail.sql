-- uses: banded_points, compared_points, latest_known_event
SELECT series_id, period_start, b.value, b.center_band, b.upper_band, b.lower_band, b.signal,
       previous_change, seasonal_change, recent_average, baseline_average, shift,
       coalesce(state, 'not_enough_history') AS state, event_id, event_label,
       b.signal LIKE '%band' AND coalesce(months_since <= 3, false) AS explained, b.caution
FROM banded_points b
JOIN latest_known_event USING (series_id, period_start)
LEFT JOIN compared_points USING (series_id, period_start)
WHERE b.visible
