-- uses: spans
SELECT subscription_id, s.account_id, churn_event_id, start_month, end_month,
       date_trunc('month', churn_date)::DATE AS churn_month,
       coalesce(churn_month, end_month) AS inactive_month,
       amount AS mrr
FROM spans s
LEFT JOIN churn_events c ON s.account_id IS NOT DISTINCT FROM c.account_id
