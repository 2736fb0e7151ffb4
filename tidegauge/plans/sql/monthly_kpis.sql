-- uses: subscription_lifecycle
WITH pairs AS (SELECT 1 AS unit, * FROM subscription_lifecycle)
SELECT * FROM {kpi_table}
