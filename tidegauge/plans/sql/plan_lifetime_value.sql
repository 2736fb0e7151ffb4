-- uses: active_spans, span_months
WITH RECURSIVE states AS MATERIALIZED (
    SELECT account_id, month, sum(amount) AS revenue,
           first(coalesce(lower(trim(plan_tier, ' ')), 'unknown')
                 ORDER BY amount DESC, subscription_id) AS plan
    FROM active_spans
    WHERE account_id IS NOT NULL
    GROUP BY account_id, month
), moves AS MATERIALIZED (
    SELECT a.plan, a.revenue, b.plan AS next_plan
    FROM states a
    LEFT JOIN states b ON b.account_id = a.account_id AND b.month = a.month + INTERVAL 1 MONTH
    WHERE a.month < (SELECT max(month) FROM span_months)
), worth(step, by_plan) AS (
    SELECT 0, MAP([]::VARCHAR[], []::DOUBLE[])
    UNION ALL
    SELECT step + 1, MAP(list(plan), list(ltv))
    FROM (
        SELECT step, plan, 0.8 * avg(revenue) + avg(coalesce(by_plan[next_plan], 0)) AS ltv
        FROM worth, moves
        WHERE step < 60
        GROUP BY step, plan
    )
    GROUP BY step
)
SELECT plan, count(*) AS account_months, avg(revenue) AS arpu,
       avg((next_plan IS NULL)::INT) AS churn_rate,
       (SELECT by_plan FROM worth WHERE step = 60)[plan] AS ltv
FROM moves
GROUP BY plan
