-- uses: compared_points
WITH RECURSIVE epochs(series_id, change_no, begins) AS (
    SELECT DISTINCT series_id, 0::BIGINT, 1::BIGINT FROM compared_points
    UNION ALL
    SELECT series_id, change_no + 1, min(ordinal) - 2
    FROM epochs JOIN compared_points USING (series_id)
    WHERE ordinal - begins + 1 >= 15 AND abs(shift) > threshold
    GROUP BY series_id, change_no
)
SELECT e.series_id, change_no, found.period_start AS found_period,
       opening.period_start AS epoch_start, found.recent_average, found.baseline_average
FROM epochs e
JOIN compared_points opening ON opening.series_id = e.series_id AND opening.ordinal = begins
JOIN compared_points found ON found.series_id = e.series_id AND found.ordinal = begins + 2
WHERE change_no > 0
