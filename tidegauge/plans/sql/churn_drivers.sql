-- uses: spans
WITH months AS (
    SELECT unnest(generate_series(
        min(start_month), max(greatest(start_month, end_month)), INTERVAL 1 MONTH
    ))::DATE AS month
    FROM spans
), base AS (
    SELECT DISTINCT month, account_id FROM months, spans
    WHERE account_id IS NOT NULL AND start_month < month AND month <= coalesce(end_month, month)
), uses AS (
    SELECT * FROM feature_usage JOIN subscriptions USING (subscription_id)
), facts(owner, day, kind) AS (
    SELECT account_id, start_date, 'upgrade' FROM subscriptions WHERE upgrade_flag
    UNION SELECT account_id, start_date, 'downgrade' FROM subscriptions WHERE downgrade_flag
    UNION SELECT account_id, submitted_at::DATE, 'escalation' FROM support_tickets
          WHERE escalation_flag
    UNION SELECT account_id, submitted_at::DATE, 'low_satisfaction' FROM support_tickets
          WHERE satisfaction_score IN (1, 2)
    UNION SELECT account_id, usage_date, 'errors' FROM uses WHERE error_count > 0
    UNION SELECT account_id, usage_date, 'no_usage' FROM uses
), judged AS (
    SELECT month, factor,
           EXISTS (
               FROM facts
               WHERE owner = account_id AND kind = factor AND day BETWEEN month - 90 AND month - 1
           ) != (factor = 'no_usage') AS exposed,
           EXISTS (
               FROM churn_events c
               WHERE c.account_id = base.account_id AND date_trunc('month', churn_date) = month
           ) AS churned
    FROM base, unnest([
        'upgrade', 'downgrade', 'escalation', 'low_satisfaction', 'errors', 'no_usage'
    ]) t(factor)
)
SELECT month, factor,
       count(*) FILTER (exposed) AS exposed_accounts,
       count(*) FILTER (exposed AND churned) AS exposed_churned,
       count(*) FILTER (NOT exposed) AS other_accounts,
       count(*) FILTER (NOT exposed AND churned) AS other_churned,
       exposed_churned / nullif(exposed_accounts, 0)
           / (nullif(other_churned, 0) / nullif(other_accounts, 0)) AS relative_risk
FROM judged
GROUP BY month, factor
