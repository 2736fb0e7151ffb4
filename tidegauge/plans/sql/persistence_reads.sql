-- uses: latest_points
SELECT series_id, streak, range_tone AS persistence_tone,
       CASE WHEN streak = 0 THEN 'No repeated signal'
            WHEN streak = 1 THEN 'Single-period signal'
            WHEN streak > 1 THEN 'Repeated signal' END AS streak_label,
       CASE WHEN streak = 0 THEN 'none'
            WHEN streak = 1 THEN 'fresh_' || range_tone
            WHEN streak > 1 THEN 'persistent_' || range_tone
            ELSE 'no_data' END AS read_code
FROM metric_series LEFT JOIN latest_points USING (series_id)
