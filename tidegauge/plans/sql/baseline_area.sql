-- uses: compared_points
SELECT a.series_id, a.period_start AS from_period, b.period_start AS to_period,
       (a.shift + b.shift) / 2 AS mean_shift, mean_shift * a.better > 0 AS favourable
FROM compared_points a
JOIN compared_points b ON a.series_id = b.series_id AND a.recency = b.recency + 1
WHERE a.visible AND a.shift IS NOT NULL
