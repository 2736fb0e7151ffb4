WITH ages AS (
    SELECT plan_tier, billing_frequency,
           date_diff('month', start_date, coalesce(
               end_date, (SELECT max(greatest(start_date, end_date)) FROM subscriptions)
           ))::INT AS age,
           count(end_date) AS ended, count(*) - count(end_date) AS still_running
    FROM subscriptions
    WHERE start_date IS NOT NULL AND (end_date < start_date) IS NOT TRUE AND is_trial IS NOT TRUE
    GROUP BY 1, 2, 3
), exposed AS (
    SELECT plan_tier, billing_frequency, age,
           sum(ended + still_running) OVER (
               PARTITION BY plan_tier, billing_frequency ORDER BY age DESC
           )::BIGINT AS at_risk,
           ended, still_running
    FROM ages
)
SELECT *, product(1 - ended / at_risk) OVER (
           PARTITION BY plan_tier, billing_frequency ORDER BY age
       ) AS survival
FROM exposed
