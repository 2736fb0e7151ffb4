-- uses: active_spans
WITH numbered AS (
    SELECT *, year(month) * 12 + month(month)
              - dense_rank() OVER (PARTITION BY account_id ORDER BY month) AS run
    FROM active_spans
    WHERE account_id IS NOT NULL
), spells AS (
    SELECT account_id, min(month) AS start_month,
           if(bool_or(end_month IS NULL), NULL, max(end_month)) AS inactive_month,
           count(DISTINCT subscription_id) AS subscription_count
    FROM numbered
    GROUP BY account_id, run
)
SELECT account_id, (row_number() OVER w)::INT AS spell_no, start_month, inactive_month,
       subscription_count,
       date_diff('month', lag(inactive_month) OVER w, start_month)::INT AS months_away
FROM spells
WINDOW w AS (PARTITION BY account_id ORDER BY start_month)
