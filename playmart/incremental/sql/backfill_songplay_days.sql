SELECT start_time::DATE AS play_date, count(*) FILTER (first_day < DATE '2021-01-25') AS rows_before,
       count(*) AS rows_after, rows_before != rows_after AS rewritten
FROM matches WHERE start_time IS NOT NULL AND user_id IS NOT NULL GROUP BY play_date
