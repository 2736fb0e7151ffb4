WITH starts AS (
    SELECT account_id, start_date, lower(trim(plan_tier, ' ')) AS tier FROM subscriptions
), on_basic AS (
    SELECT account_id, min(start_date) AS basic FROM starts WHERE tier = 'basic' GROUP BY ALL
), on_pro AS (
    SELECT account_id, min(start_date) AS pro FROM starts JOIN on_basic USING (account_id)
    WHERE tier = 'pro' AND start_date > basic GROUP BY ALL
), on_enterprise AS (
    SELECT account_id, min(start_date) AS enterprise FROM starts JOIN on_pro USING (account_id)
    WHERE tier = 'enterprise' AND start_date > pro GROUP BY ALL
)
SELECT industry, count(*) AS total_accounts, count(basic) AS reached_basic,
       count(pro) AS reached_pro, count(enterprise) AS reached_enterprise,
       avg(pro - basic) AS days_to_pro, avg(enterprise - pro) AS days_to_enterprise
FROM accounts
LEFT JOIN on_basic USING (account_id)
LEFT JOIN on_pro USING (account_id)
LEFT JOIN on_enterprise USING (account_id)
GROUP BY industry
