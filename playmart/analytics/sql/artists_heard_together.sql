WITH held AS (
    SELECT user_id, session_id, artist_id, count(*) OVER (PARTITION BY artist_id) AS n
    FROM songplays WHERE session_id IS NOT NULL AND artist_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*) AS n_sessions,
       n_sessions / (a.n + b.n - n_sessions) AS jaccard
FROM held AS a JOIN held AS b USING (user_id, session_id)
WHERE artist_a < artist_b
GROUP BY artist_a, artist_b, a.n, b.n HAVING n_sessions >= 3
