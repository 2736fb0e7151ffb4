WITH counted AS (
    SELECT industry, date_trunc('week', submitted_at)::DATE AS week_start,
           count(DISTINCT ticket_id) AS tickets
    FROM support_tickets LEFT JOIN accounts USING (account_id)
    GROUP BY ALL
), weeks AS (
    SELECT industry AS line, unnest(generate_series(
               min(week_start), (SELECT max(week_start) FROM counted), INTERVAL 7 DAY
           ))::DATE AS period
    FROM counted
    GROUP BY industry
), to_band AS (
    SELECT line, period, coalesce(tickets, 0) AS value, 52 AS size, 1.25 AS k, 1e-9 AS tolerance
    FROM weeks LEFT JOIN counted ON line IS NOT DISTINCT FROM industry AND period = week_start
)
SELECT line AS industry, period AS week_start, value AS tickets, center_band, upper_band,
       lower_band, signal
FROM {banded}
