-- uses: account_revenue, span_months
WITH base AS (
    SELECT account_id, (month + INTERVAL 1 YEAR)::DATE AS month, revenue AS earlier
    FROM account_revenue
)
SELECT month, industry, count(*) AS base_accounts,
       sum(earlier)::DECIMAL(18, 2) AS base_mrr,
       sum(coalesce(revenue, 0))::DECIMAL(18, 2) AS current_mrr,
       current_mrr / nullif(base_mrr, 0) AS net_retention,
       sum(least(earlier, coalesce(revenue, 0))) / nullif(base_mrr, 0) AS gross_retention
FROM base
JOIN span_months USING (month)
LEFT JOIN account_revenue USING (account_id, month)
LEFT JOIN accounts USING (account_id)
GROUP BY month, industry
