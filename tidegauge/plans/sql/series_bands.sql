-- uses: banded_points
SELECT series_id, period_start, value, size AS window_size, center_band, upper_band, lower_band,
       signal
FROM banded_points
