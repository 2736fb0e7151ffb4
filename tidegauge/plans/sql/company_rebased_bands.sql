-- uses: monthly_metrics
WITH monthly AS (
    SELECT *, (
        SELECT max(date_trunc('month', event_month))::DATE FROM known_events
        WHERE board_id IS NULL AND is_rebase AND date_trunc('month', event_month) <= month
    ) AS epoch_start
    FROM monthly_metrics
), to_band AS (
    SELECT *, (metric, epoch_start) AS line, month AS period, 12 AS size, 1.25 AS k, 0 AS tolerance
    FROM {main_metrics}
)
SELECT metric, month, epoch_start, value, center_band, upper_band, lower_band, signal FROM {banded}
