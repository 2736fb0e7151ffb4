-- uses: points, compared_points
WITH ready AS (
    SELECT series_id, min(period_start) AS first_ready_period
    FROM compared_points
    WHERE visible AND ordinal >= 15
    GROUP BY ALL
)
SELECT series_id, count(*) AS visible_periods, first_ready_period,
       sum((period_start < first_ready_period)::INT)::BIGINT AS warmup_periods
FROM points LEFT JOIN ready USING (series_id)
WHERE visible
GROUP BY series_id, first_ready_period
