SELECT artist, song,
       (row_number() OVER (PARTITION BY artist, song ORDER BY count(*) DESC, next_artist, next_song))::INTEGER AS place,
       next_artist, next_song, count(*) AS n_moves,
       count(*) / sum(count(*)) OVER (PARTITION BY artist, song) AS probability
FROM session_plays
WHERE next_artist != artist OR next_song != song
GROUP BY artist, song, next_artist, next_song QUALIFY place <= 3
