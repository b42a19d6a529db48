SELECT played.artist, played.song, count(*) AS n_plays, count(later.ts) AS n_followed,
       count(*) FILTER (later.ts - played.ts < 30000) AS n_skipped, n_skipped / nullif(n_followed, 0) AS skip_rate
FROM session_plays AS played
ASOF LEFT JOIN (SELECT DISTINCT userid, sessionid, ts FROM events WHERE ts IS NOT NULL) AS later
    ON later.userid = played.userid AND later.sessionid = played.sessionid AND played.ts < later.ts
GROUP BY played.artist, played.song
