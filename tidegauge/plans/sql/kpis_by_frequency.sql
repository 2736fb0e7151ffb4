-- uses: spans
WITH floored AS (
    SELECT frequency, step, account_id, amount,
           date_trunc(part, start_date)::DATE AS first_period,
           date_trunc(part, end_date)::DATE AS end_period
    FROM spans, (VALUES
        ('daily', 'day', INTERVAL 1 DAY),
        ('weekly', 'week', INTERVAL 7 DAY),
        ('monthly', 'month', INTERVAL 1 MONTH),
        ('quarterly', 'quarter', INTERVAL 3 MONTH)
    ) t(frequency, part, step)
), periods AS (
    SELECT frequency, unnest(generate_series(
               min(first_period), max(greatest(first_period, end_period)), step
           ))::DATE AS period_start
    FROM floored
    GROUP BY frequency, step
), judged AS (
    SELECT *, coalesce(end_period, 'infinity') AS until,
           first_period <= period_start AND period_start < until AS is_active,
           first_period < period_start AND period_start <= until AS is_starting,
           period_start = until AS is_churned
    FROM periods JOIN floored USING (frequency)
)
SELECT frequency, period_start,
       count(DISTINCT account_id) FILTER (is_active) AS active_customers,
       count(DISTINCT account_id) FILTER (is_starting) AS starting_customers,
       count(DISTINCT account_id) FILTER (is_churned) AS churned_customers,
       sum(if(is_active, amount, 0))::DECIMAL(18, 2) AS mrr,
       sum(if(is_starting, amount, 0))::DECIMAL(18, 2) AS starting_mrr,
       sum(if(is_churned, amount, 0))::DECIMAL(18, 2) AS churned_mrr,
       churned_customers / nullif(starting_customers, 0) AS customer_churn_rate,
       churned_mrr / nullif(starting_mrr, 0) AS revenue_churn_rate,
       mrr / nullif(starting_mrr, 0) - 1 AS mrr_growth_rate
FROM judged
GROUP BY frequency, period_start
