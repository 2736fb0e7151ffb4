-- uses: spans, span_months
SELECT plan_tier, month,
       count(DISTINCT account_id)
           FILTER (start_month <= month AND month < coalesce(end_month, 'infinity'))
           AS active_customers,
       count(DISTINCT account_id) FILTER (start_month = month) AS new_customers,
       count(DISTINCT account_id) FILTER (end_month = month) AS churned_customers
FROM spans, span_months
GROUP BY ALL
