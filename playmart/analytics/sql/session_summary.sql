SELECT userid, sessionid, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_events,
       count(*) FILTER (page = 'NextSong') AS n_plays,
       first(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST) AS entry_page,
       last(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST) AS exit_page
FROM (SELECT DISTINCT userid, sessionid, ts, iteminsession, page FROM events)
WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
