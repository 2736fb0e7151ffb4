-- uses: compared_points
SELECT series_id, period_start, value, ordinal, previous_change, seasonal_change,
       ['risk', 'normal', 'opportunity'][sign(previous_change * better)::INT + 2] AS previous_tone,
       ['risk', 'normal', 'opportunity'][sign(seasonal_change * better)::INT + 2] AS seasonal_tone,
       CASE WHEN 'risk' IN (previous_tone, seasonal_tone) THEN 'risk'
            WHEN 'opportunity' IN (previous_tone, seasonal_tone) THEN 'opportunity'
            ELSE 'normal' END AS momentum_tone
FROM compared_points
