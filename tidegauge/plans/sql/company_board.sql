-- uses: monthly_metrics
WITH monthly AS (SELECT 1 AS unit, 0 AS tolerance, * FROM monthly_metrics)
SELECT * EXCLUDE (unit)
FROM unnest([
    'mrr_growth_rate', 'arpu_growth_rate', 'active_customer_growth_rate',
    'customer_churn_rate', 'revenue_churn_rate'
]) t(metric)
LEFT JOIN {monthly_board} USING (metric)
