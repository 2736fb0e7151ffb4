-- uses: kpis_without_churn_key
SELECT month, mrr, active_customers,
       mrr / nullif(lag(mrr) OVER (ORDER BY month), 0) - 1 AS mrr_growth_rate
FROM kpis_without_churn_key
