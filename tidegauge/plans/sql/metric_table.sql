-- Takes pairs(unit, account_id, start_month, inactive_month, mrr); gives each unit's metrics.
WITH months AS (
    SELECT unit, unnest(generate_series(
               min(start_month), max(greatest(start_month, inactive_month)), INTERVAL 1 MONTH
           ))::DATE AS month
    FROM pairs
    GROUP BY unit
), judged AS (
    SELECT unit, month, account_id, mrr AS amount,
           start_month <= month AND month < coalesce(inactive_month, 'infinity') AS is_active,
           start_month < month AND month <= coalesce(inactive_month, 'infinity') AS is_starting,
           start_month = month AS is_new,
           inactive_month = month AS is_churned
    FROM months JOIN pairs USING (unit)
), counted AS (
    SELECT unit, month,
           sum(if(is_active, amount, 0))::DECIMAL(18, 2) AS mrr,
           sum(if(is_starting, amount, 0))::DECIMAL(18, 2) AS starting_mrr,
           sum(if(is_churned, amount, 0))::DECIMAL(18, 2) AS churned_mrr,
           count(DISTINCT account_id) FILTER (is_active) AS active_customers,
           count(DISTINCT account_id) FILTER (is_starting) AS starting_customers,
           count(DISTINCT account_id) FILTER (is_new) AS new_customers,
           count(DISTINCT account_id) FILTER (is_churned) AS churned_customers
    FROM judged
    GROUP BY unit, month
), kpis AS (
    SELECT unit, month, mrr, (12 * mrr)::DECIMAL(18, 2) AS arr,
           active_customers, starting_customers, new_customers,
           new_customers - churned_customers AS net_customer_adds,
           mrr / nullif(active_customers, 0) AS arpu,
           churned_customers / nullif(starting_customers, 0) AS customer_churn_rate,
           churned_mrr / nullif(starting_mrr, 0) AS revenue_churn_rate,
           0.8 * arpu / nullif(customer_churn_rate, 0) AS ltv_raw,
           churned_customers, starting_mrr, churned_mrr
    FROM counted
)
SELECT *,
       mrr / nullif(lag(mrr) OVER history, 0) - 1 AS mrr_growth_rate,
       arpu / nullif(lag(arpu) OVER history, 0) - 1 AS arpu_growth_rate,
       active_customers / nullif(lag(active_customers) OVER history, 0) - 1
           AS active_customer_growth_rate,
       starting_customers < 20 AS customer_churn_caution,
       starting_mrr < 10000 OR coalesce(revenue_churn_rate > 1, false) AS revenue_churn_caution,
       if(count(customer_churn_rate) OVER six >= 3, avg(customer_churn_rate) OVER six, NULL)
           AS customer_churn_rate_smoothed_6p,
       0.8 * arpu / nullif(customer_churn_rate_smoothed_6p, 0) AS ltv,
       customer_churn_caution OR customer_churn_rate_smoothed_6p IS NULL AS ltv_caution
FROM kpis
WINDOW history AS (PARTITION BY unit ORDER BY month),
       six AS (PARTITION BY unit ORDER BY month ROWS 5 PRECEDING)
