-- uses: compared_points
SELECT series_id, period_start, recent_average, baseline_average, shift, threshold, state,
       baseline_tone AS tone
FROM compared_points
