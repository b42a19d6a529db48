SELECT table_name, n_rows AS rows_first, 2 * n_rows AS rows_second,
       CASE WHEN table_name = 'songplays' THEN 0 ELSE n_keys END AS n_duplicate_keys
FROM loaded_sizes
