-- uses: monthly_metrics, standard_scenarios
-- The main metrics in bands, once per scenario, frequency and period choice.
WITH monthly AS (SELECT * FROM monthly_metrics),
to_band AS (
    SELECT *, (scenario, frequency, period_choice, metric) AS line, month AS period,
           1e-9 AS tolerance,
           coalesce(date_diff('month', month, max(month) OVER ()) < shown, true) AS visible
    FROM {main_metrics}, standard_scenarios,
         (VALUES ('daily', 365), ('weekly', 52), ('monthly', 12), ('quarterly', 4)) f(frequency, size),
         (VALUES ('all', NULL), ('last_12', 12), ('custom', 18)) c(period_choice, shown)
)
SELECT * FROM {banded}
