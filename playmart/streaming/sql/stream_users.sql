SELECT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level, min(ts) AS first_ts,
       max(ts) AS last_ts
FROM events WHERE userid IS NOT NULL GROUP BY ALL
