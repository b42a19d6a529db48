-- Shared relations: the star of the history and, with the prefix "loaded", that of the archived delivery.
events AS (
    SELECT *, round(length)::BIGINT AS seconds, epoch_ms(ts) AS instant, epoch_ms(ts // 1000 * 1000) AS start_time
    FROM log_events
),
records AS (
    SELECT *, artist_name AS artist, title AS song, round(duration)::BIGINT AS seconds,
           round(artist_latitude)::DECIMAL(18, 0) AS latitude, round(artist_longitude)::DECIMAL(18, 0) AS longitude
    FROM song_records
),
plays AS (
    SELECT *, userid::VARCHAR AS user_id, sessionid AS session_id, useragent AS user_agent
    FROM events WHERE page = 'NextSong'
),
matches AS (
    SELECT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent, min(log_day) AS first_day
    FROM plays JOIN records USING (artist, song, seconds)
    GROUP BY ALL
),
songplays AS (
    SELECT * EXCLUDE (first_day) FROM matches WHERE start_time IS NOT NULL AND user_id IS NOT NULL
),
users AS (
    SELECT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level
    FROM events WHERE user_id IS NOT NULL GROUP BY ALL
),
songs AS (
    SELECT song_id, title, artist_id, year, seconds::DECIMAL(18, 0) AS duration
    FROM records WHERE song_id IS NOT NULL GROUP BY ALL
),
artists AS (
    SELECT artist_id, artist AS name, artist_location AS location, latitude, longitude
    FROM records WHERE artist_id IS NOT NULL GROUP BY ALL
),
times AS (
    SELECT start_time FROM events WHERE ts IS NOT NULL GROUP BY ALL
),
loaded_plays AS (
    SELECT *, length::BIGINT AS seconds, epoch_ms(ts // 1000 * 1000) AS start_time
    FROM loaded_events WHERE page = 'NextSong' AND ts IS NOT NULL AND userid IS NOT NULL
),
loaded_tracks AS (
    SELECT artist_name AS artist, title AS song, duration::BIGINT AS seconds, song_id, artist_id FROM loaded_songs
),
loaded_songplays AS (
    SELECT DISTINCT start_time, userid::VARCHAR AS user_id, level, song_id, artist_id, sessionid AS session_id,
           location, useragent AS user_agent
    FROM loaded_plays JOIN loaded_tracks USING (artist, song, seconds)
),
loaded_users AS (
    SELECT DISTINCT userid AS id, firstname, lastname, gender, level FROM loaded_events WHERE id IS NOT NULL
),
loaded_song_versions AS (
    SELECT DISTINCT song_id AS id, title, artist_id, year, duration FROM loaded_songs WHERE id IS NOT NULL
),
loaded_artists AS (
    SELECT DISTINCT artist_id AS id, artist_name, artist_location, artist_latitude, artist_longitude
    FROM loaded_songs WHERE id IS NOT NULL
),
loaded_times AS (
    SELECT DISTINCT epoch_ms(ts // 1000 * 1000) AS id FROM loaded_events WHERE id IS NOT NULL
),
loaded_sizes (table_no, table_name, n_rows, n_keys) AS (
    SELECT 1, 'staging_songs', count(*), NULL FROM loaded_songs
    UNION ALL SELECT 2, 'staging_events', count(*), NULL FROM loaded_events
    UNION ALL SELECT 3, 'songplays', count(*), count(*) FROM loaded_songplays
    UNION ALL SELECT 4, 'users', count(*), count(DISTINCT id) FROM loaded_users
    UNION ALL SELECT 5, 'songs', count(*), count(DISTINCT id) FROM loaded_song_versions
    UNION ALL SELECT 6, 'artists', count(*), count(DISTINCT id) FROM loaded_artists
    UNION ALL SELECT 7, 'time', count(*), count(DISTINCT id) FROM loaded_times
)
