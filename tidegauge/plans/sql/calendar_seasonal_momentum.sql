-- uses: points
WITH dated AS (
    SELECT series_id, period_start, value,
           if(frequency = 'weekly', period_start - 364, (period_start - INTERVAL 1 YEAR)::DATE)
               AS year_ago_period
    FROM points
    WHERE value IS NOT NULL
)
SELECT d.*, p.value AS year_ago_value, d.value - p.value AS seasonal_change
FROM dated d LEFT JOIN points p ON p.series_id = d.series_id AND p.period_start = year_ago_period
