WITH days AS (
    SELECT userid, instant::DATE AS activity_date, last(level ORDER BY ts, level) AS closing
    FROM events WHERE userid IS NOT NULL AND ts IS NOT NULL AND level IN ('free', 'paid') GROUP BY ALL
),
spans AS (
    SELECT *, lag(closing) OVER by_day AS opening, lead(activity_date) OVER by_day AS next_date
    FROM days WINDOW by_day AS (PARTITION BY userid ORDER BY activity_date)
)
SELECT activity_date,
       count(*) FILTER (opening IS NULL AND closing = 'paid') AS n_first_seen,
       count(*) FILTER (opening = 'free' AND closing = 'paid') AS n_upgraded,
       count(*) FILTER (opening = 'paid' AND closing = 'free') AS n_downgraded,
       (SELECT count(*) FROM spans AS held
        WHERE held.closing = 'paid' AND held.activity_date <= today.activity_date
          AND (held.next_date IS NULL OR held.next_date > today.activity_date)) AS n_paying
FROM spans AS today GROUP BY activity_date
