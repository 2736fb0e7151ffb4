-- Each use of a named feature on a known day, with its account.
SELECT u.*, account_id, date_trunc('month', usage_date)::DATE AS month
FROM feature_usage u JOIN subscriptions USING (subscription_id)
WHERE account_id IS NOT NULL AND feature_name IS NOT NULL AND usage_date IS NOT NULL
