-- uses: spans
SELECT DISTINCT cancellation_id, subscription_id, account_id, amount AS mrr, start_month,
       coalesce(date_trunc('month', cancelled_at)::DATE, end_month) AS inactive_month,
       coalesce(start_month < coalesce(inactive_month, 'infinity'), false) AS ever_active
FROM cancellations JOIN spans ON sub_id = subscription_id
