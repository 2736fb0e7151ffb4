-- uses: folder_status, export_subscription_rows, export_churn_rows
WITH keyed AS (
    SELECT *, if(churn_key = 'subscription', subscription_id, account_id) AS link
    FROM export_churn_rows
    WHERE churn_key != 'none'
), linked AS (
    SELECT *, if(churn_key = 'subscription', subscription_id, account_id) AS link
    FROM export_subscription_rows
    JOIN folder_status USING (folder)
    LEFT JOIN (SELECT DISTINCT folder, churn_key FROM keyed) USING (folder)
    WHERE status = 'ok'
), pairs AS (
    SELECT s.folder AS unit, s.account_id, mrr,
           date_trunc('month', start_date)::DATE AS start_month,
           date_trunc('month', coalesce(churn_date, end_date))::DATE AS inactive_month
    FROM linked s LEFT JOIN keyed c ON s.folder = c.folder AND s.link IS NOT DISTINCT FROM c.link
)
SELECT * RENAME (unit AS folder) FROM {metric_table}
