-- uses: subscription_lifecycle, company_bands
WITH losses AS (
    SELECT inactive_month AS month, account_id, sum(mrr)::DECIMAL(18, 2) AS lost
    FROM subscription_lifecycle
    WHERE account_id IS NOT NULL
    GROUP BY ALL
)
SELECT month, row_number() OVER (PARTITION BY month ORDER BY lost DESC, account_id)::INT AS place,
       account_id, lost AS churned_mrr, lost / nullif(b.churned_mrr, 0) AS share
FROM losses JOIN company_bands b USING (month)
WHERE scenario = 'normal' AND metric = 'revenue_churn_rate' AND signal = 'above_band'
QUALIFY place <= 10
