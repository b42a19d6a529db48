WITH owners AS (
    SELECT sessionid, any_value(userid) AS owner, count(DISTINCT userid) AS n_users FROM events GROUP BY ALL
)
SELECT DISTINCT sessionid, iteminsession, ts, page, auth,
       CASE WHEN n_users = 1 THEN owner END AS proposed_userid,
       CASE WHEN n_users = 1 THEN 'sole_user' WHEN n_users > 1 THEN 'several_users' ELSE 'no_user' END AS basis
FROM events LEFT JOIN owners USING (sessionid)
WHERE userid IS NULL
