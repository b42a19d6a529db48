SELECT log_day, (log_day - instant::DATE)::INTEGER AS days_late, count(*) AS n_rows,
       count(*) FILTER (copy_no > 1) AS n_repeats
FROM (
    SELECT *, row_number() OVER (
                  PARTITION BY artist, auth, firstname, gender, iteminsession, lastname, length, level, location,
                               method, page, registration, sessionid, song, status, ts, useragent, userid
                  ORDER BY log_day
              ) AS copy_no
    FROM events
)
GROUP BY ALL
