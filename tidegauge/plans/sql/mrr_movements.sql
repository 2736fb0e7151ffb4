-- uses: account_revenue, span_months
WITH paired AS (
    SELECT month, a.revenue AS now, b.revenue AS earlier,
           month = min(month) OVER (PARTITION BY account_id) AS is_first
    FROM account_revenue a
    FULL JOIN (
        SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM account_revenue
    ) b USING (account_id, month)
), summed AS (
    SELECT month, sum(earlier) AS starting_mrr,
           sum(now) FILTER (is_first) AS new_mrr,
           sum(now) FILTER (earlier IS NULL AND NOT is_first) AS reactivated_mrr,
           sum(now - earlier) FILTER (now > earlier) AS expansion_mrr,
           sum(earlier - now) FILTER (now < earlier) AS contraction_mrr,
           sum(earlier) FILTER (now IS NULL) AS lost_mrr,
           sum(now) AS mrr
    FROM span_months LEFT JOIN paired USING (month)
    GROUP BY month
)
SELECT month, coalesce(COLUMNS('mrr'), 0)::DECIMAL(18, 2) FROM summed
