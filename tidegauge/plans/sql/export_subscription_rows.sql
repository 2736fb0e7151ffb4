-- uses: export_values
SELECT folder, record_no,
       max(text) FILTER (role = 'subscription') AS subscription_id,
       max(text) FILTER (role = 'account') AS account_id,
       max(day) FILTER (role = 'start') AS start_date,
       max(day) FILTER (role = 'end') AS end_date,
       coalesce(try_cast(max(text) FILTER (role = 'amount') AS DECIMAL(18, 2)), 0) AS mrr,
       bool_or(role IN ('start', 'end') AND text IS NOT NULL AND day IS NULL) AS bad_date
FROM export_values
WHERE stem = 'subscription'
GROUP BY folder, record_no
