-- uses: active_spans
-- The revenue of each account in each month in which it is active.
SELECT account_id, month, sum(amount) AS revenue
FROM active_spans
WHERE account_id IS NOT NULL
GROUP BY ALL
