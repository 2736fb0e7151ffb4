-- uses: export_values
SELECT folder, record_no,
       max(text) FILTER (role = 'subscription') AS subscription_id,
       max(text) FILTER (role = 'account') AS account_id,
       max(day) FILTER (role = 'date') AS churn_date,
       bool_or(role = 'date' AND text IS NOT NULL AND day IS NULL) AS bad_date,
       coalesce(max(role) FILTER (role != 'date' AND column_position > 0), 'none') AS churn_key
FROM export_values
WHERE stem = 'churn'
GROUP BY folder, record_no
