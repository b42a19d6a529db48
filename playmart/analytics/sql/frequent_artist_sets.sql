WITH RECURSIVE held AS (
    SELECT DISTINCT userid, sessionid, artist FROM session_plays
),
total AS (
    SELECT count(DISTINCT (userid, sessionid)) AS n_all FROM held
),
occurrences (userid, sessionid, artists) AS (
    SELECT userid, sessionid, [artist] FROM held
    UNION ALL
    SELECT userid, sessionid, list_append(artists, artist)
    FROM occurrences JOIN held USING (userid, sessionid), total
    WHERE artist > artists[-1]
    QUALIFY count(*) OVER (PARTITION BY artists, artist) >= greatest(10, n_all / 1000)
)
SELECT artists, len(artists)::INTEGER AS set_size, count(*) AS n_sessions, count(*) / n_all AS support
FROM occurrences, total WHERE set_size > 1 GROUP BY artists, n_all
