WITH typed AS (
    SELECT board_id, scenario_count, coalesce(scenarios, [
               struct_pack(label := 'Early Signal', k := '0.75'),
               struct_pack(label := 'Normal', k := '1.25'),
               struct_pack(label := 'Flexible', k := '1.5')
           ]) AS entries
    FROM boards
), placed AS (
    SELECT *, unnest(range(
               least(8, greatest(1, coalesce(nullif(scenario_count, 0), len(entries))))
           ))::INT AS "position"
    FROM typed
), cleaned AS (
    SELECT board_id, "position", try_cast(entries["position" + 1].k AS DOUBLE) AS number,
           coalesce(nullif(regexp_replace(
               entries["position" + 1].label, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
           ), ''), 'Scenario ' || ("position" + 1)) AS label
    FROM placed
)
SELECT board_id, "position",
       coalesce(nullif(trim(regexp_replace(lower(label), '[^a-z0-9]+', '_', 'g'), '_'), ''),
                'scenario') || '_' || "position" AS scenario_id,
       label,
       round(greatest(0.1, if(isfinite(number) AND number != 0, number, 1.25)), 2) AS k
FROM cleaned
