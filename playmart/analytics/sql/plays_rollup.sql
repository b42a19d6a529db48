SELECT (3 - grouping(year) - grouping(month) - grouping(level))::INTEGER AS depth, year, month, level,
       count(*) AS n_plays, count(DISTINCT user_id) AS n_users, count(DISTINCT song_id) AS n_songs
FROM (SELECT *, year(start_time)::INTEGER AS year, month(start_time)::INTEGER AS month FROM songplays)
GROUP BY ROLLUP (year, month, level) HAVING n_plays > 0
