WITH typed AS (
    SELECT edit_id, event_id, board_id, action, is_rebase,
           if(regexp_matches(month_text, '^\d{4}-\d\d') AND month_text NOT LIKE '0000%',
              try_cast(month_text[:7] || '-01' AS DATE), NULL) AS event_month,
           regexp_replace(label, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS label
    FROM known_event_edits
), history AS (
    SELECT *, 'add' AS action FROM known_events
    UNION ALL BY NAME
    SELECT * FROM typed
    WHERE action = 'remove' OR action = 'add' AND event_month IS NOT NULL AND label != ''
)
SELECT event_id, board_id, date_trunc('month', event_month)::DATE AS event_month, label,
       coalesce(is_rebase, false) AS is_rebase
FROM history
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY edit_id DESC NULLS LAST) = 1
    AND action = 'add'
