-- uses: current_readings
-- Each current reading with the settings of its series and board.
SELECT r.*, board_id, metric, label, value_format, frequency,
       series_id AS line, period_start AS period,
       if(direction = 'lower', -1, 1) AS better,
       CASE frequency WHEN 'daily' THEN 365 WHEN 'weekly' THEN 52
                      WHEN 'quarterly' THEN 4 ELSE 12 END AS size,
       row_number() OVER (PARTITION BY series_id ORDER BY period_start DESC) AS recency,
       CASE WHEN period_choice = 'last_12' THEN recency <= 12
            WHEN period_choice IS DISTINCT FROM 'custom' THEN true
            WHEN custom_periods < 0 THEN recency = 1
            WHEN custom_periods > 0 THEN recency <= custom_periods
            ELSE recency <= 18 END AS visible,
       CASE metric
            WHEN 'customer_churn_rate' THEN coalesce(starting_base, 0) < 20
            WHEN 'revenue_churn_rate' THEN coalesce(starting_base, 0) < 10000
                                           OR coalesce(value > 1, false)
            ELSE false END AS caution
FROM current_readings r
LEFT JOIN metric_series USING (series_id)
LEFT JOIN boards USING (board_id)
