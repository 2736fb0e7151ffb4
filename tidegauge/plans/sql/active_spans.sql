-- uses: spans, span_months
-- Each subscription once for every month in which it is active.
SELECT month, spans.*
FROM span_months
JOIN spans ON start_month <= month AND month < coalesce(end_month, 'infinity')
