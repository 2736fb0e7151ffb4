-- uses: view_bands
WITH to_compare AS (SELECT * FROM view_bands),
own_events AS (
    SELECT date_trunc('month', event_month) AS marked, max(event_id) AS event_id,
           arg_max(label, event_id) AS event_label,
           string_agg(event_id, ',' ORDER BY event_id) AS ids
    FROM known_events WHERE board_id IS NULL GROUP BY 1
)
SELECT b.scenario, b.frequency, b.period_choice, b.metric, month, b.value,
       b.center_band, b.upper_band, b.lower_band, b.signal,
       previous_change, seasonal_change, recent_average, baseline_average, event_id, event_label,
       b.signal LIKE '%band' AND coalesce(date_diff('month', marked, month) <= 3, false) AS explained,
       b.caution, shift, coalesce(baseline_tone, 'normal') AS baseline_tone,
       (shift + lag(shift) OVER (PARTITION BY line ORDER BY month)) / 2 AS mean_shift,
       mean_shift * b.better > 0 AS favourable,
       coalesce(month < min(month) FILTER (shift IS NOT NULL) OVER (PARTITION BY line), false)
           AS warmup,
       if(marked = month, ids, NULL) AS marker_ids
FROM to_compare b
LEFT JOIN {compared} USING (line, month)
ASOF LEFT JOIN own_events ON month >= marked
WHERE b.visible
