-- uses: compared_points
WITH numbered AS (
    SELECT *, ordinal = max(ordinal) OVER (PARTITION BY series_id) AS is_last FROM compared_points
), breaks AS (
    SELECT *, ordinal - row_number() OVER (PARTITION BY series_id ORDER BY ordinal) AS run
    FROM numbered
    WHERE signal LIKE '%band'
)
SELECT series_id, min(period_start) AS first_period, max(period_start) AS last_period,
       count(*) AS periods,
       count(*) FILTER (signal = 'above_band') AS above_periods,
       count(*) FILTER (signal = 'below_band') AS below_periods,
       bool_or(is_last) AS ongoing
FROM breaks
GROUP BY series_id, run
