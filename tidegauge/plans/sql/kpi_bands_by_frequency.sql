-- uses: kpis_by_frequency
WITH to_band AS (
    SELECT *, (frequency, metric) AS line, period_start AS period, 1.25 AS k, 0 AS tolerance,
           CASE frequency WHEN 'daily' THEN 365 WHEN 'weekly' THEN 52
                          WHEN 'monthly' THEN 12 ELSE 4 END AS size
    FROM kpis_by_frequency UNPIVOT INCLUDE NULLS (
        value FOR metric IN (mrr_growth_rate, customer_churn_rate, revenue_churn_rate)
    )
)
SELECT frequency, metric, period_start, value, center_band, upper_band, lower_band, signal
FROM {banded}
