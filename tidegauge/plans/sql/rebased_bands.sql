-- uses: points
WITH dated AS (
    SELECT *, (
        SELECT max(date_trunc('month', event_month))::DATE FROM known_events e
        WHERE e.board_id = p.board_id AND is_rebase
          AND date_trunc('month', event_month) <= period_start
    ) AS epoch_start
    FROM points p
), to_band AS (
    SELECT * REPLACE ((series_id, epoch_start) AS line), 1.25 AS k, 0 AS tolerance FROM dated
)
SELECT series_id, period_start, epoch_start, value, center_band, upper_band, lower_band, signal
FROM {banded}
