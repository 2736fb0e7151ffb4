-- uses: board_summary
WITH candidates AS (
    SELECT *, if(persistence_tone = 'risk', streak, 0) AS risk_streak
    FROM board_summary
    WHERE risk_count >= 1
)
SELECT board_id,
       row_number() OVER (
           PARTITION BY board_id ORDER BY risk_count DESC, risk_streak DESC, series_id
       )::INT AS place,
       series_id, segment, metric, risk_count, risk_streak,
       count(*) OVER (PARTITION BY board_id) AS series_at_risk
FROM candidates
QUALIFY place <= 10
