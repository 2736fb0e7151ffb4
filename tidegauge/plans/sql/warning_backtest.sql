-- uses: points, standard_scenarios
WITH to_band AS (
    SELECT * REPLACE ((series_id, scenario) AS line), 0 AS tolerance
    FROM points, standard_scenarios WHERE metric IS NOT NULL
), to_compare AS (
    SELECT * FROM {banded}
), judged AS (
    SELECT *, signal = if(better = 1, 'below_band', 'above_band') AS at_risk,
           lag(signal) OVER history LIKE '%band' AS broke_before,
           list(state) OVER (history ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING) AS coming,
           list_contains(coming, 'negative_shift') AS worsens
    FROM {compared}
    WINDOW history AS (PARTITION BY line ORDER BY period)
    QUALIFY len(coming) = 3 AND state IN ('no_shift', 'positive_shift')
), warned AS (
    SELECT metric, size, worsens, scenario AS warning, at_risk AS fires FROM judged
    UNION ALL
    SELECT metric, size, worsens, unnest(['momentum', 'persistence']), unnest([
        least(previous_change * better, seasonal_change * better) < 0, at_risk AND broke_before
    ])
    FROM judged WHERE scenario = 'normal'
)
SELECT metric, size AS window_size, warning,
       count(*) FILTER (fires AND worsens) AS hits,
       count(*) FILTER (fires AND NOT worsens) AS false_alarms,
       count(*) FILTER (NOT fires AND worsens) AS misses,
       count(*) FILTER (NOT fires AND NOT worsens) AS quiet,
       hits / nullif(hits + false_alarms, 0) AS "precision",
       hits / nullif(hits + misses, 0) AS recall
FROM warned
GROUP BY 1, 2, 3
