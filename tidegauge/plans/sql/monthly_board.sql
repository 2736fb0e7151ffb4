-- Takes monthly(unit, tolerance, ...), a metric table; gives each unit's summary board.
WITH to_band AS (
    SELECT *, (unit, metric) AS line, month AS period, 12 AS size, 1.25 AS k FROM {main_metrics}
), to_compare AS (
    SELECT * FROM {banded}
), latest AS (
    SELECT * REPLACE (
               if(abs(previous_change) < tolerance, 0, previous_change) AS previous_change,
               if(abs(seasonal_change) < tolerance, 0, seasonal_change) AS seasonal_change
           ),
           ordinal - max(if(signal LIKE '%band', 0, ordinal)) OVER (PARTITION BY line) AS streak,
           count(*) FILTER (caution) OVER (PARTITION BY line) AS cautioned_months
    FROM {compared}
    QUALIFY ordinal = max(ordinal) OVER (PARTITION BY line)
)
SELECT unit, metric, month, value, signal,
       CASE WHEN signal NOT LIKE '%band' THEN 'normal'
            WHEN (signal = 'above_band') = (better = 1) THEN 'opportunity'
            WHEN signal IS NOT NULL THEN 'risk' END AS range_tone,
       previous_change, seasonal_change,
       CASE WHEN least(previous_change * better, seasonal_change * better) < 0 THEN 'risk'
            WHEN greatest(previous_change * better, seasonal_change * better) > 0 THEN 'opportunity'
            WHEN value IS NOT NULL THEN 'normal' END AS momentum_tone,
       streak, shift, baseline_tone, cautioned_months
FROM (SELECT DISTINCT unit, metric FROM to_band) LEFT JOIN latest USING (unit, metric)
