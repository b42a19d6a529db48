WITH cells (table_name, key_value, column_name, cell) AS (
    SELECT 'users', userid::VARCHAR, unnest(['firstname', 'lastname', 'gender', 'level']),
           unnest([firstname, lastname, gender, level])
    FROM events
    UNION
    SELECT 'songs', song_id, unnest(['title', 'artist_id', 'year', 'duration']),
           unnest([title, artist_id, year::VARCHAR, seconds::VARCHAR])
    FROM records
    UNION
    SELECT 'artists', artist_id, unnest(['artist_name', 'artist_location', 'artist_latitude', 'artist_longitude']),
           unnest([artist_name, artist_location, latitude::VARCHAR, longitude::VARCHAR])
    FROM records
)
SELECT table_name, key_value, column_name, count(*) AS n_values
FROM cells WHERE key_value IS NOT NULL GROUP BY ALL HAVING n_values > 1
