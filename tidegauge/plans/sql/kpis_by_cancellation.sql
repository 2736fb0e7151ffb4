-- uses: spans
WITH pairs AS (
    SELECT 1 AS unit, account_id, start_month, amount AS mrr,
           coalesce(date_trunc('month', cancelled_at)::DATE, end_month) AS inactive_month
    FROM spans LEFT JOIN cancellations ON sub_id = subscription_id
)
SELECT * FROM {kpi_table}
