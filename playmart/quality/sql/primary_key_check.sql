WITH candidates (table_name, id) AS (
    SELECT 'users', user_id::VARCHAR FROM users
    UNION ALL
    SELECT 'songs', song_id FROM records GROUP BY song_id, title, artist_id, year, seconds
    UNION ALL
    SELECT 'artists', artist_id FROM records GROUP BY artist_id, artist_name, artist_location, latitude, longitude
    UNION ALL
    SELECT 'time', start_time::VARCHAR FROM events GROUP BY start_time
),
counts AS (
    SELECT table_name, id, count(*) AS n FROM candidates GROUP BY ALL
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS n_rows, coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT AS n_null_keys,
       count(id) AS n_keys, count(id) FILTER (n > 1) AS n_duplicate_keys, n_null_keys + n_duplicate_keys = 0 AS passed
FROM unnest(['users', 'songs', 'artists', 'time']) AS names (table_name)
LEFT JOIN counts USING (table_name)
GROUP BY table_name
