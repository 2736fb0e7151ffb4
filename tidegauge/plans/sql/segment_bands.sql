-- uses: segment_monthly_metrics, standard_scenarios
WITH monthly AS (SELECT * FROM segment_monthly_metrics),
to_band AS (
    SELECT *, (industry, country, metric, scenario) AS line, month AS period, 12 AS size,
           1e-9 AS tolerance
    FROM {main_metrics}, standard_scenarios
)
SELECT industry, country, metric, scenario, month, value, center_band, upper_band, lower_band,
       signal,
       CASE WHEN signal NOT LIKE '%band' THEN 'normal'
            WHEN (signal = 'above_band') = (better = 1) THEN 'opportunity'
            ELSE 'risk' END AS tone
FROM {banded}
