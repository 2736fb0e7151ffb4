-- uses: latest_points
SELECT series_id, period_start, value, signal, range_tone,
       upper(range_tone[1]) || range_tone[2:] AS tone_label,
       CASE WHEN value IS NULL THEN 'no_data'
            WHEN signal = 'warming_up' THEN 'warming_up'
            WHEN signal = 'normal' THEN 'inside'
            WHEN s.metric NOT IN (
                'mrr_growth_rate', 'arpu_growth_rate', 'active_customer_growth_rate',
                'customer_churn_rate', 'revenue_churn_rate'
            ) THEN 'outside'
            WHEN range_tone = 'opportunity' THEN 'favourable'
            WHEN s.metric LIKE '%churn%' THEN 'high_churn'
            WHEN value < 0 THEN 'contracting'
            ELSE 'slower_growth' END AS read_code
FROM metric_series s LEFT JOIN latest_points USING (series_id)
