-- uses: compared_points
-- Each series' last visible point with a value, and what the visible range says about it.
SELECT * REPLACE (
           value - lag(value) OVER (PARTITION BY series_id ORDER BY period) AS previous_change
       ),
       ordinal - coalesce(
           max(ordinal) FILTER (signal NOT LIKE '%band') OVER shown, min(ordinal) OVER shown - 1
       ) AS streak,
       count(*) FILTER (caution) OVER shown AS cautioned,
       min(period) FILTER (caution) OVER shown AS first_period,
       max(period) FILTER (caution) OVER shown AS last_period
FROM compared_points
WHERE visible
WINDOW shown AS (PARTITION BY series_id)
QUALIFY ordinal = max(ordinal) OVER shown
