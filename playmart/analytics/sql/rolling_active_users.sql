WITH activity AS (
    SELECT DISTINCT userid, instant::DATE AS day FROM events WHERE userid IS NOT NULL AND ts IS NOT NULL
)
SELECT activity_date, count(DISTINCT userid) FILTER (day = activity_date) AS users_1d,
       count(DISTINCT userid) FILTER (day > activity_date - 7) AS users_7d, count(DISTINCT userid) AS users_28d
FROM (SELECT DISTINCT day AS activity_date FROM activity)
JOIN activity ON day BETWEEN activity_date - 27 AND activity_date
GROUP BY ALL
