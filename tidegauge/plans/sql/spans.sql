-- Each subscription with its months and its amount.
SELECT *,
       date_trunc('month', start_date)::DATE AS start_month,
       date_trunc('month', end_date)::DATE AS end_month,
       coalesce(try_cast(trim(mrr_amount, ' ') AS DECIMAL(18, 2)), 0) AS amount
FROM subscriptions
