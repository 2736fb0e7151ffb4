-- uses: subscription_lifecycle
WITH pairs AS (
    SELECT 1 AS unit, account_id, start_month, mrr,
           coalesce(max(churn_month), end_month) AS inactive_month
    FROM subscription_lifecycle
    GROUP BY subscription_id, account_id, start_month, end_month, mrr
)
SELECT * FROM {kpi_table}
