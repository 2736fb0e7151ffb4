-- uses: spans
WITH pairs AS (
    SELECT 1 AS unit, account_id, start_month, end_month AS inactive_month, amount AS mrr
    FROM spans
)
SELECT * FROM {kpi_table}
