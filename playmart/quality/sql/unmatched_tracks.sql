WITH missing AS (
    SELECT artist, song, seconds, count(*) AS n_events, count(DISTINCT userid) AS n_users
    FROM plays ANTI JOIN records USING (artist, song, seconds)
    WHERE artist IS NOT NULL AND song IS NOT NULL AND seconds IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       CASE
           WHEN EXISTS (FROM records WHERE artist_name = missing.artist AND title = missing.song) THEN 'duration'
           WHEN EXISTS (FROM records WHERE artist_name = missing.artist) THEN 'title'
           ELSE 'artist'
       END AS reason
FROM missing
