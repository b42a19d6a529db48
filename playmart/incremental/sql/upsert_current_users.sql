SELECT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level, ts AS last_ts
FROM events
WHERE userid IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY userid ORDER BY ts DESC, iteminsession DESC, level DESC, lastname DESC, firstname DESC, gender DESC
) = 1
