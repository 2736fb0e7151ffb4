-- uses: monthly_metrics, standard_scenarios
WITH monthly AS (SELECT * FROM monthly_metrics),
to_band AS (
    SELECT *, (scenario, metric) AS line, month AS period, 12 AS size, 0 AS tolerance
    FROM {main_metrics}, standard_scenarios
)
SELECT * FROM {banded}
