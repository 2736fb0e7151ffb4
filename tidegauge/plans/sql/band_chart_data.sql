-- uses: company_bands
SELECT scenario, period_choice, metric, month,
       CASE metric WHEN 'mrr_growth_rate' THEN 'MRR Growth'
                   WHEN 'arpu_growth_rate' THEN 'ARPU Growth'
                   WHEN 'active_customer_growth_rate' THEN 'Customer Growth'
                   WHEN 'customer_churn_rate' THEN 'Customer Churn'
                   ELSE 'Revenue Churn' END AS metric_name,
       value, center_band, upper_band, lower_band, signal
FROM company_bands, unnest(['all', 'last_12', 'custom']) t(period_choice)
QUALIFY period_choice != 'last_12' OR date_diff('month', month, max(month) OVER ()) < 12
