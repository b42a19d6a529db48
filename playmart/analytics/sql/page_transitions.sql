WITH moves AS (
    SELECT page AS from_page,
           lead(page) OVER (PARTITION BY userid, sessionid ORDER BY ts, iteminsession NULLS FIRST, page) AS to_page
    FROM (SELECT DISTINCT userid, sessionid, ts, iteminsession, page FROM events)
    WHERE COLUMNS(* EXCLUDE (iteminsession)) IS NOT NULL
)
SELECT from_page, to_page, count(*) AS n_moves, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM moves WHERE to_page IS NOT NULL GROUP BY from_page, to_page
