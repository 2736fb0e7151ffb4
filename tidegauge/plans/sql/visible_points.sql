-- uses: points
SELECT series_id, period_start, value, recency FROM points WHERE visible
