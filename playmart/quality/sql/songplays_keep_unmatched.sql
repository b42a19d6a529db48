SELECT DISTINCT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent,
       title IS NOT NULL AS matched
FROM plays LEFT JOIN records USING (artist, song, seconds)
WHERE ts IS NOT NULL AND userid IS NOT NULL
