-- uses: points
WITH to_band AS (SELECT *, 1.25 AS k, 0 AS tolerance FROM points)
SELECT *, CASE WHEN signal NOT LIKE '%band' THEN 'normal'
               WHEN (signal = 'above_band') = (better = 1) THEN 'opportunity'
               ELSE 'risk' END AS range_tone
FROM {banded}
