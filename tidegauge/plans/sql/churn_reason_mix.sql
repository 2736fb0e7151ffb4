WITH mix AS (
    SELECT date_trunc('month', churn_date)::DATE AS month,
           coalesce(nullif(lower(trim(reason_code, ' ')), ''), 'unknown') AS reason,
           count(*) AS event_count, count(DISTINCT account_id) AS account_count,
           count(*) FILTER (is_reactivation) AS reactivations,
           sum(coalesce(refund_amount_usd, 0))::DECIMAL(18, 2) AS refunds
    FROM (SELECT DISTINCT * FROM churn_events WHERE churn_date IS NOT NULL)
    GROUP BY ALL
), shares AS (
    SELECT *, event_count / sum(event_count) OVER (PARTITION BY month) AS share FROM mix
)
SELECT a.*, if(a.month - INTERVAL 1 MONTH IN (SELECT month FROM mix),
               a.share - coalesce(b.share, 0), NULL) AS share_change
FROM shares a LEFT JOIN shares b ON b.reason = a.reason AND b.month = a.month - INTERVAL 1 MONTH
