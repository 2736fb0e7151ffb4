-- uses: points, standard_scenarios
WITH to_band AS (
    SELECT * REPLACE ((series_id, scenario) AS line), 0 AS tolerance
    FROM points, standard_scenarios
)
SELECT series_id, scenario, signal, count(*) AS periods FROM {banded} GROUP BY ALL
