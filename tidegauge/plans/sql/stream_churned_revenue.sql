-- uses: spans
WITH counted AS (
    SELECT DISTINCT *, date_trunc('month', churn_date)::DATE AS month
    FROM churn_events
    WHERE account_id IS NOT NULL AND churn_date IS NOT NULL
), exposed AS (
    SELECT month, sum(amount) AS running
    FROM (SELECT DISTINCT account_id, month FROM counted) JOIN spans USING (account_id)
    WHERE start_date < month AND coalesce(end_date, 'infinity') >= month
    GROUP BY month
)
SELECT month, count(*) AS event_count, count(DISTINCT account_id) AS churned_accounts,
       sum(coalesce(refund_amount_usd, 0))::DECIMAL(18, 2) AS refunds,
       coalesce(running, 0)::DECIMAL(18, 2) AS exposed_mrr
FROM counted LEFT JOIN exposed USING (month)
GROUP BY month, running
