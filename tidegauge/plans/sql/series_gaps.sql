-- uses: points
WITH held AS (
    SELECT DISTINCT series_id, name, unit, date_trunc(unit, period_start)::DATE AS day
    FROM points JOIN (VALUES
        (365, 'daily', 'day'), (52, 'weekly', 'week'), (12, 'monthly', 'month'),
        (4, 'quarterly', 'quarter')
    ) t(size, name, unit) USING (size)
), calendar AS (
    SELECT series_id, name,
           unnest(generate_series(min(day), max(day), ('1 ' || unit)::INTERVAL))::DATE AS day
    FROM held GROUP BY series_id, name, unit
)
SELECT c.series_id, c.day AS missing_period, c.name AS frequency,
       min(c.day) OVER gap AS gap_start, count(*) OVER gap AS gap_periods
FROM calendar c ASOF JOIN held h ON c.series_id = h.series_id AND c.day >= h.day
WHERE c.day != h.day
WINDOW gap AS (PARTITION BY c.series_id, h.day)
