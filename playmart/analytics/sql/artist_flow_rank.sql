WITH RECURSIVE edges AS (
    SELECT artist, next_artist, count(*) / sum(count(*)) OVER (PARTITION BY artist) AS share
    FROM session_plays WHERE next_artist != artist GROUP BY artist, next_artist
),
scores (iteration, artist, score) AS (
    SELECT 0, artist, 1 / count(*) OVER () FROM session_plays GROUP BY artist
    UNION ALL
    SELECT iteration + 1, scores.artist,
           0.85 * coalesce(inflow, 0)
               + (0.15 + 0.85 * coalesce(sum(score) FILTER (senders.artist IS NULL) OVER (), 0)) / count(*) OVER ()
    FROM scores
    LEFT JOIN (SELECT DISTINCT artist FROM edges) AS senders ON senders.artist = scores.artist
    LEFT JOIN (SELECT next_artist, sum(score * share) AS inflow FROM scores JOIN edges USING (artist) GROUP BY ALL)
        ON next_artist = scores.artist
    WHERE iteration < 20
)
SELECT artist, score FROM scores WHERE iteration = 20
