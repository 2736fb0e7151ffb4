WITH counted AS (
    SELECT DISTINCT * FROM feature_usage WHERE feature_name IS NOT NULL AND usage_date IS NOT NULL
), days AS (
    SELECT feature_name,
           unnest(generate_series(min(usage_date), max(usage_date), INTERVAL 1 DAY))::DATE
               AS usage_date
    FROM counted
    GROUP BY feature_name
), to_band AS (
    SELECT feature_name AS line, usage_date AS period,
           coalesce(sum(usage_count), 0)::BIGINT AS uses,
           coalesce(sum(error_count), 0)::BIGINT AS value,
           365 AS size, 1.25 AS k, 1e-9 AS tolerance
    FROM days LEFT JOIN counted USING (feature_name, usage_date)
    GROUP BY 1, 2
)
SELECT line AS feature_name, period AS usage_date, uses, value AS errors,
       value / nullif(uses, 0) AS error_rate, center_band, upper_band, lower_band, signal
FROM {banded}
