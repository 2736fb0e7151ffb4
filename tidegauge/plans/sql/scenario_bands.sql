-- uses: points, scenario_settings
WITH to_band AS (
    SELECT p.* REPLACE ((series_id, scenario_id) AS line), scenario_id, k, 0 AS tolerance
    FROM points p JOIN scenario_settings USING (board_id)
)
SELECT series_id, period_start, scenario_id, k, value, center_band, upper_band, lower_band, signal
FROM {banded}
