-- uses: account_revenue, span_months
WITH grid AS (
    SELECT account_id, month
    FROM (SELECT account_id, min(month) AS since FROM account_revenue GROUP BY ALL)
    JOIN span_months ON month >= since
), to_band AS (
    SELECT account_id AS line, month AS period, coalesce(revenue, 0)::DECIMAL(18, 2) AS mrr,
           mrr::DOUBLE AS value, 12 AS size, 2 AS k, 1e-6 AS tolerance
    FROM grid LEFT JOIN account_revenue USING (account_id, month)
)
SELECT line AS account_id, period AS month, mrr, center_band, upper_band, lower_band, signal
FROM {banded}
