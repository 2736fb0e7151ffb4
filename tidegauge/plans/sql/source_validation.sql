WITH tests AS (
    SELECT 'subscriptions' AS table_name, subscription_id AS row_id, rule, broken
    FROM subscriptions s LEFT JOIN accounts a ON a.account_id = s.account_id, LATERAL (VALUES
        ('missing_account', s.account_id IS NULL),
        ('unknown_account', s.account_id IS NOT NULL AND a.account_id IS NULL),
        ('missing_start', start_date IS NULL),
        ('end_before_start', end_date < start_date),
        ('start_before_signup', start_date < signup_date),
        ('bad_amount', try_cast(mrr_amount AS DECIMAL(18, 2)) IS NULL)
    ) t(rule, broken)
    UNION ALL
    SELECT 'churn_events', churn_event_id, rule, broken
    FROM churn_events c LEFT JOIN accounts a ON a.account_id = c.account_id, LATERAL (VALUES
        ('missing_account', c.account_id IS NULL),
        ('unknown_account', c.account_id IS NOT NULL AND a.account_id IS NULL),
        ('missing_date', churn_date IS NULL),
        ('churn_before_signup', churn_date < signup_date)
    ) t(rule, broken)
    UNION ALL
    SELECT 'support_tickets', ticket_id, rule, broken
    FROM support_tickets s LEFT JOIN accounts a ON a.account_id = s.account_id, LATERAL (VALUES
        ('missing_account', s.account_id IS NULL),
        ('unknown_account', s.account_id IS NOT NULL AND a.account_id IS NULL),
        ('closed_before_submitted', closed_at < submitted_at),
        ('bad_score', satisfaction_score < 1 OR satisfaction_score > 5)
    ) t(rule, broken)
    UNION ALL
    SELECT 'feature_usage', usage_id, 'unknown_subscription',
           subscription_id NOT IN (SELECT subscription_id FROM subscriptions)
    FROM feature_usage
    UNION ALL
    SELECT 'churn_events', churn_event_id, 'repeated', count(*) > 1 FROM churn_events GROUP BY 2
    UNION ALL
    SELECT 'feature_usage', usage_id, 'repeated', count(*) > 1 FROM feature_usage GROUP BY 2
    UNION ALL
    SELECT 'support_tickets', ticket_id, 'repeated', count(*) > 1 FROM support_tickets GROUP BY 2
)
SELECT DISTINCT table_name, row_id, rule FROM tests WHERE broken
