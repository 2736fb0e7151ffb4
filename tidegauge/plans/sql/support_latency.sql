WITH served AS (
    SELECT t.*, lower(trim(plan_tier, ' ')) AS plan_tier,
           CASE WHEN seats >= 50 THEN 'large' WHEN seats >= 10 THEN 'medium'
                WHEN seats < 10 THEN 'small' END AS seat_band
    FROM support_tickets t
    LEFT JOIN subscriptions s
           ON s.account_id = t.account_id AND start_date <= submitted_at::DATE
          AND submitted_at::DATE < coalesce(end_date, 'infinity')
    QUALIFY row_number() OVER (
        PARTITION BY ticket_id ORDER BY start_date DESC, subscription_id DESC
    ) = 1
)
SELECT plan_tier, seat_band, count(*) AS tickets, count(*) FILTER (escalation_flag) AS escalated,
       list_sort(list(first_response_time_minutes))[(count(first_response_time_minutes) + 1) // 2]
           AS response_p50,
       list_sort(list(first_response_time_minutes))[
           (9 * count(first_response_time_minutes) + 9) // 10
       ] AS response_p90,
       avg(resolution_time_hours)
           FILTER (isfinite(resolution_time_hours) AND resolution_time_hours >= 0)
           AS mean_resolution_hours
FROM served
GROUP BY plan_tier, seat_band
