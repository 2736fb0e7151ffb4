-- uses: account_usage
WITH marked AS (
    SELECT *, min(usage_date) FILTER (is_beta_feature) OVER w AS first_beta,
           max(usage_date) FILTER (NOT is_beta_feature) OVER w > first_beta AS is_kept
    FROM account_usage
    WINDOW w AS (PARTITION BY feature_name, account_id)
)
SELECT feature_name, month, count(DISTINCT account_id) AS beta_accounts,
       count(DISTINCT account_id) FILTER (usage_date = first_beta) AS new_accounts,
       sum(new_accounts) OVER (PARTITION BY feature_name ORDER BY month)::BIGINT AS total_accounts,
       count(DISTINCT account_id) FILTER (usage_date = first_beta AND is_kept) AS kept_accounts
FROM marked
WHERE is_beta_feature
GROUP BY feature_name, month
