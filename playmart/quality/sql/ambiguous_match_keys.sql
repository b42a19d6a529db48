WITH shared AS (
    SELECT artist_name, title, seconds, count(DISTINCT song_id) AS n_song_ids, min(song_id) AS first_song_id,
           max(song_id) AS last_song_id
    FROM records
    WHERE artist_name IS NOT NULL AND title IS NOT NULL AND seconds IS NOT NULL
    GROUP BY ALL HAVING n_song_ids > 1
)
SELECT *, (SELECT count(*) FROM plays WHERE artist = artist_name AND song = title AND seconds = shared.seconds)
              AS n_events
FROM shared
