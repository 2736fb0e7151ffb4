-- uses: compared_points
SELECT series_id, period_start, value, previous_change, recent_average, baseline_average, shift,
       threshold, abs(shift) > threshold AS shifted
FROM compared_points
QUALIFY ordinal = max(ordinal) OVER (PARTITION BY series_id)
