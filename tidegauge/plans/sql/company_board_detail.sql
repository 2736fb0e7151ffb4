-- uses: company_bands
WITH to_compare AS (SELECT * FROM company_bands WHERE scenario = 'normal')
SELECT metric, month, b.value, b.center_band, b.upper_band, b.lower_band, b.signal,
       previous_change, seasonal_change, recent_average, baseline_average,
       event_id, label AS event_label,
       b.signal LIKE '%band' AND coalesce(date_diff('month', event_month, month) <= 3, false)
           AS explained,
       b.caution
FROM to_compare b
LEFT JOIN {compared} USING (metric, month)
LEFT JOIN LATERAL (
    SELECT * FROM known_events
    WHERE board_id IS NULL AND date_trunc('month', event_month) <= b.month
    ORDER BY date_trunc('month', event_month) DESC, event_id DESC
    LIMIT 1
) ON true
QUALIFY date_diff('month', month, max(month) OVER ()) < 18
