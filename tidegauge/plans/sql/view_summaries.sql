-- uses: view_bands
WITH to_compare AS (SELECT * FROM view_bands),
latest AS (
    SELECT line, month, value, signal,
           CASE WHEN signal NOT LIKE '%band' THEN 'normal'
                WHEN (signal = 'above_band') = (better = 1) THEN 'opportunity'
                ELSE 'risk' END AS range_tone,
           value - lag(value) OVER shown_so_far AS change, seasonal_change,
           CASE WHEN least(change * better, seasonal_change * better) < 0 THEN 'risk'
                WHEN greatest(change * better, seasonal_change * better) > 0 THEN 'opportunity'
                ELSE 'normal' END AS momentum_tone,
           least(count(*) OVER shown_so_far,
                 ordinal - max(if(signal LIKE '%band', 0, ordinal)) OVER shown_so_far) AS streak,
           shift, baseline_tone, count(*) FILTER (caution) OVER shown_so_far AS cautioned_months,
           CASE WHEN shift IS NULL THEN 'not_enough_history'
                WHEN abs(shift) <= greatest(0.01 * abs(baseline_average), 0.0001) THEN 'in_line'
                ELSE if(shift < 0, 'lower', 'higher') END AS baseline_code
    FROM {compared}
    WHERE visible
    WINDOW shown_so_far AS (PARTITION BY line ORDER BY month)
    QUALIFY month = max(month) OVER (PARTITION BY line)
)
SELECT * EXCLUDE (line) RENAME (change AS previous_change)
FROM (SELECT DISTINCT line, scenario, frequency, period_choice, metric FROM view_bands)
LEFT JOIN latest USING (line)
