WITH clients AS (
    SELECT *, CASE WHEN contains(useragent, '(') THEN substr(useragent, strpos(useragent, '(') + 1) END AS rest
    FROM events
)
SELECT CASE WHEN strpos(rest, ';') > 1 THEN split_part(rest, ';', 1) ELSE 'unknown' END AS device, level,
       count(*) AS n_events, count(*) FILTER (page = 'NextSong') AS n_plays,
       count(*) FILTER (status >= 400) AS n_errors, count(DISTINCT userid) AS n_users
FROM clients GROUP BY ALL
