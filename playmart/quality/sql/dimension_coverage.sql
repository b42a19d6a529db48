WITH dimension (table_name, id) AS (
    SELECT 'users', user_id::VARCHAR FROM users
    UNION ALL SELECT 'songs', song_id FROM songs
    UNION ALL SELECT 'artists', artist_id FROM artists
    UNION ALL SELECT 'time', start_time::VARCHAR FROM times
),
fact (table_name, id) AS (
    SELECT unnest(['users', 'songs', 'artists', 'time']), unnest([user_id, song_id, artist_id, start_time::VARCHAR])
    FROM songplays
)
SELECT name AS table_name,
       (SELECT count(DISTINCT id) FROM dimension WHERE table_name = name) AS n_keys,
       (SELECT count(DISTINCT id) FROM dimension ANTI JOIN fact USING (table_name, id) WHERE table_name = name)
           AS n_unused,
       (SELECT count(*) FROM fact ANTI JOIN dimension USING (table_name, id) WHERE table_name = name) AS n_orphans,
       (SELECT count(*) FROM fact JOIN dimension USING (table_name, id) WHERE table_name = name) AS n_joined
FROM unnest(['users', 'songs', 'artists', 'time']) AS names (name)
