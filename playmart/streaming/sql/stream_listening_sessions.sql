WITH paused AS (
    SELECT userid, ts, page, ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts) > 1800000 AS after_pause
    FROM events WHERE userid IS NOT NULL AND ts IS NOT NULL
)
SELECT userid, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_events,
       count(*) FILTER (page = 'NextSong') AS n_plays
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY userid ORDER BY ts) AS visit_no FROM paused)
GROUP BY userid, visit_no
