WITH counts (table_name, dist_key, key_value, n) AS (
    SELECT 'songplays', 'user_id', user_id, count(*) FROM songplays GROUP BY 3
    UNION ALL SELECT 'songs', 'artist_id', artist_id, count(*) FROM songs GROUP BY 3
    UNION ALL SELECT 'time', 'year', year(start_time)::VARCHAR, count(*) FROM times GROUP BY 3
)
SELECT table_name, dist_key, sum(n)::BIGINT AS n_rows, count(*) AS n_values,
       first(key_value ORDER BY n DESC, key_value NULLS FIRST) AS top_value, max(n) AS top_rows,
       max(n) / sum(n) AS top_share
FROM counts GROUP BY ALL
