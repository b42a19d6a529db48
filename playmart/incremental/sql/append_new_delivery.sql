WITH delivered_songplays AS (
    SELECT start_time, userid::VARCHAR, level, song_id, artist_id, sessionid, location, useragent
    FROM loaded_plays
    JOIN (FROM loaded_tracks UNION SELECT artist, song, seconds, song_id, artist_id FROM records)
        USING (artist, song, seconds)
),
sizes (table_name, rows_before, rows_after) AS (
    SELECT 'songplays', (SELECT count(*) FROM songplays), count(*) FROM (FROM songplays UNION FROM delivered_songplays)
    UNION ALL SELECT 'users', (SELECT count(*) FROM users), count(*) FROM (FROM users UNION FROM loaded_users)
    UNION ALL SELECT 'songs', (SELECT count(*) FROM songs), count(*) FROM (FROM songs UNION FROM loaded_song_versions)
    UNION ALL SELECT 'artists', (SELECT count(*) FROM artists), count(*) FROM (FROM artists UNION FROM loaded_artists)
    UNION ALL SELECT 'time', (SELECT count(*) FROM times), count(*) FROM (FROM times UNION FROM loaded_times)
)
SELECT table_name, rows_before, rows_after - rows_before AS rows_added, rows_after FROM sizes
