-- uses: segment_monthly_metrics
WITH monthly AS (
    SELECT struct_pack(industry, country) AS unit, 1e-9 AS tolerance, * FROM segment_monthly_metrics
)
SELECT unit.industry, unit.country, * EXCLUDE (unit) FROM {monthly_board}
