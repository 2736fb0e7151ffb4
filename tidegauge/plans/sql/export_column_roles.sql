-- uses: export_file_choice, export_headers
SELECT folder, stem, role,
       [name FOR name IN candidates IF list_contains(headers, name)][1] AS column_name,
       if(column_name IS NULL, NULL, list_position(headers, column_name)) AS column_position
FROM export_file_choice
JOIN (VALUES
    ('subscription', 'subscription', ['subscription_id', 'id', 'sub_id']),
    ('subscription', 'account', ['account_id', 'customer_id', 'account', 'tenant_id']),
    ('subscription', 'start', ['start_date', 'subscription_start', 'created_at', 'signup_date']),
    ('subscription', 'amount',
     ['mrr', 'mrr_amount', 'monthly_recurring_revenue', 'monthly_fee', 'price']),
    ('subscription', 'end', ['end_date']),
    ('churn', 'subscription', ['subscription_id', 'sub_id']),
    ('churn', 'account', ['account_id', 'customer_id', 'account', 'tenant_id']),
    ('churn', 'date', ['churn_date', 'cancelled_at', 'canceled_at', 'event_date', 'date'])
) t(stem, role, candidates) USING (stem)
LEFT JOIN export_headers USING (folder, stem)
WHERE file_id IS NOT NULL
