WITH origins AS (
    SELECT artist_id, latitude, longitude FROM records WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY latitude, longitude) = 1
)
SELECT latitude, longitude, count(*) AS n_plays, count(DISTINCT artist_id) AS n_artists,
       count(DISTINCT user_id) AS n_users
FROM songplays LEFT JOIN origins USING (artist_id) GROUP BY ALL
