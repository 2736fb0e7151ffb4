-- uses: subscription_lifecycle
WITH pairs AS (
    SELECT struct_pack(industry, country) AS unit, l.*
    FROM subscription_lifecycle l LEFT JOIN accounts USING (account_id)
)
SELECT unit.industry, unit.country, * EXCLUDE (unit) FROM {metric_table}
