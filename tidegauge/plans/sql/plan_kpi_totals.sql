-- uses: active_spans
SELECT month,
       ['plan_billing', 'plan', 'billing', 'total'][grouping(plan_tier, billing_frequency) + 1]
           AS grain,
       plan_tier, billing_frequency,
       count(*) AS active_subscriptions,
       count(DISTINCT account_id) AS active_customers,
       sum(amount)::DECIMAL(18, 2) AS mrr,
       mrr / nullif(active_customers, 0) AS arpu
FROM active_spans
GROUP BY month, CUBE (plan_tier, billing_frequency)
