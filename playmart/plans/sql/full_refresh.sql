WITH repeated (table_name) AS (
    SELECT 'users' FROM loaded_users GROUP BY id HAVING count(*) > 1
    UNION ALL SELECT 'songs' FROM loaded_song_versions GROUP BY id HAVING count(*) > 1
    UNION ALL SELECT 'artists' FROM loaded_artists GROUP BY id HAVING count(*) > 1
)
SELECT table_no, table_name, n_rows,
       CASE WHEN table_no > 2 THEN (SELECT count(*) FROM repeated WHERE table_name = sizes.table_name) END
           AS n_duplicate_keys,
       (SELECT count(DISTINCT table_name)::INTEGER FROM repeated) AS tables_with_duplicates
FROM loaded_sizes AS sizes
