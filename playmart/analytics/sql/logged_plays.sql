-- Shared relation: the distinct plays of each session, each with the track that follows it.
session_plays AS (
    SELECT *, lead(artist) OVER in_order AS next_artist, lead(song) OVER in_order AS next_song
    FROM (SELECT DISTINCT userid, sessionid, ts, artist, song FROM plays)
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW in_order AS (PARTITION BY userid, sessionid ORDER BY ts, artist, song)
)
