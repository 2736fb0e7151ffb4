-- uses: latest_points
SELECT series_id, recent_average, baseline_average, shift, state, baseline_tone,
       CASE WHEN value IS NULL THEN 'no_data'
            WHEN shift IS NULL THEN 'not_enough_history'
            WHEN abs(shift) <= greatest(0.01 * abs(baseline_average), 0.0001) THEN 'in_line'
            WHEN shift < 0 THEN 'lower'
            ELSE 'higher' END AS read_code
FROM metric_series LEFT JOIN latest_points USING (series_id)
