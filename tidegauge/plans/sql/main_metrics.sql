-- Takes monthly(...), a metric table; gives each of its rows once per main metric.
SELECT monthly.*, metric, value, if(metric LIKE '%churn%', -1, 1) AS better,
       CASE metric WHEN 'customer_churn_rate' THEN customer_churn_caution
                   WHEN 'revenue_churn_rate' THEN revenue_churn_caution
                   ELSE false END AS caution
FROM monthly, LATERAL (VALUES
    ('mrr_growth_rate', mrr_growth_rate),
    ('arpu_growth_rate', arpu_growth_rate),
    ('active_customer_growth_rate', active_customer_growth_rate),
    ('customer_churn_rate', customer_churn_rate),
    ('revenue_churn_rate', revenue_churn_rate)
) t(metric, value)
