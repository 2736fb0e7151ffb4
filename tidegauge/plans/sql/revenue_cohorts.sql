-- uses: account_revenue, span_months
WITH grid AS (
    SELECT account_id, referral_source, month,
           date_trunc('month', signup_date)::DATE AS cohort_month,
           date_diff('month', signup_date, month)::INT AS months_since
    FROM accounts, LATERAL (
        SELECT unnest(generate_series(
            date_trunc('month', signup_date), (SELECT max(month) FROM span_months), INTERVAL 1 MONTH
        ))::DATE AS month
    )
)
SELECT cohort_month, referral_source, months_since, count(*) AS cohort_accounts,
       count(revenue) AS active_accounts, sum(coalesce(revenue, 0))::DECIMAL(18, 2) AS mrr,
       active_accounts / cohort_accounts AS retention
FROM grid LEFT JOIN account_revenue USING (account_id, month)
GROUP BY cohort_month, referral_source, months_since
