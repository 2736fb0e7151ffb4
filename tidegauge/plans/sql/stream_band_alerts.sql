-- uses: banded_points
SELECT series_id, period_start, value, upper_band, lower_band, signal
FROM banded_points
WHERE signal LIKE '%band'
