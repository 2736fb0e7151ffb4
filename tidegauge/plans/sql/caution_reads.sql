-- uses: latest_points
SELECT series_id, coalesce(cautioned, 0) AS cautioned_periods, first_period, last_period,
       CASE WHEN value IS NULL THEN 'no_data'
            WHEN caution THEN 'latest'
            ELSE ['none', 'one_period', 'several_periods'][least(cautioned, 2) + 1]
       END AS caution_code
FROM metric_series LEFT JOIN latest_points USING (series_id)
