-- uses: account_usage
SELECT feature_name, m.month,
       count(DISTINCT account_id) FILTER (u.month = m.month) AS month_accounts,
       count(DISTINCT account_id) AS year_accounts
FROM (SELECT DISTINCT feature_name, month FROM account_usage) m
JOIN account_usage u USING (feature_name)
WHERE date_diff('month', u.month, m.month) BETWEEN 0 AND 11
GROUP BY ALL
