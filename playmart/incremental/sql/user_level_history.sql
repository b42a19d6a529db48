WITH sightings AS (
    SELECT userid, ts, max(level) AS level
    FROM events WHERE userid IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL GROUP BY ALL
),
changes AS (
    FROM sightings QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY userid ORDER BY ts)
)
SELECT userid AS user_id, (row_number() OVER in_order)::INTEGER AS version, level, ts AS valid_from_ts,
       lead(ts) OVER in_order AS valid_to_ts, valid_to_ts IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY userid ORDER BY ts)
