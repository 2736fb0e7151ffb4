-- uses: latest_points
WITH signed AS (
    SELECT *, previous_change * better AS on_period, seasonal_change * better AS on_year
    FROM latest_points
)
SELECT series_id, previous_change, seasonal_change,
       CASE WHEN on_period < 0 OR on_year < 0 THEN 'risk'
            WHEN on_period > 0 OR on_year > 0 THEN 'opportunity'
            WHEN value IS NOT NULL THEN 'normal' END AS momentum_tone,
       if(momentum_tone = 'normal', 'No early signal', 'Early ' || momentum_tone) AS early_label,
       CASE WHEN value IS NULL THEN 'no_data'
            WHEN on_period IS NULL AND on_year IS NULL THEN 'no_history'
            WHEN on_period < 0 AND on_year < 0 THEN 'both_worse'
            WHEN on_period > 0 AND on_year > 0 THEN 'both_better'
            WHEN on_period < 0 AND on_year > 0 THEN 'cooling'
            WHEN on_period > 0 AND on_year < 0 THEN 'rebound'
            WHEN on_period < 0 THEN 'previous_worse'
            WHEN on_period > 0 THEN 'previous_better'
            WHEN on_year < 0 THEN 'seasonal_worse'
            ELSE 'seasonal_better' END AS read_code
FROM metric_series LEFT JOIN signed USING (series_id)
