SELECT DISTINCT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM (FROM plays ANTI JOIN records USING (artist, song, seconds))
JOIN loaded_tracks USING (artist, song, seconds)
WHERE ts IS NOT NULL AND userid IS NOT NULL
