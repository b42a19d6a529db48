WITH stored AS (
    FROM songs
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY year DESC, duration DESC, title DESC, artist_id DESC) = 1
),
changes AS (
    SELECT song_id, title, artist_id, year, duration
    FROM loaded_songs JOIN song_files USING (file_path)
    WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY modified_at DESC, file_path DESC) = 1
),
effective AS (
    FROM changes EXCEPT FROM stored
)
SELECT *, CASE WHEN song_id IN (SELECT song_id FROM stored) THEN 'updated' ELSE 'inserted' END AS action FROM effective
UNION ALL
SELECT *, 'unchanged' FROM stored ANTI JOIN effective USING (song_id)
