-- uses: points, scenario_bands
SELECT series_id, scenario_id, k, period_start, b.value, signal,
       CASE WHEN signal NOT LIKE '%band' THEN 'normal'
            WHEN (signal = 'above_band') = (better = 1) THEN 'opportunity'
            ELSE 'risk' END AS range_tone,
       length(regexp_extract(string_agg(if(signal LIKE '%band', 'x', '.'), '') OVER w, 'x*$'))
           AS streak
FROM scenario_bands b JOIN points USING (series_id, period_start)
WHERE visible AND b.value IS NOT NULL
WINDOW w AS (PARTITION BY series_id, scenario_id ORDER BY period_start)
QUALIFY lead(period_start) OVER w IS NULL
