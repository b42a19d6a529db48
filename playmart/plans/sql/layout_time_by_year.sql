SELECT year(start_time)::INTEGER AS year, count(*) AS n_rows, min(start_time) AS first_time, max(start_time) AS last_time
FROM times GROUP BY ALL
