WITH claims AS (
    SELECT DISTINCT * FROM records WHERE artist_id IS NOT NULL
),
names AS (
    SELECT artist_id, artist_name AS name FROM claims WHERE name != '' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, name) = 1
),
places AS (
    SELECT artist_id, artist_location AS location FROM claims WHERE location != '' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, location) = 1
),
positions AS (
    SELECT artist_id, latitude, longitude FROM claims
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, latitude, longitude) = 1
)
SELECT artist_id, name, location, latitude, longitude, n_songs
FROM (SELECT artist_id, count(DISTINCT song_id) AS n_songs FROM claims GROUP BY ALL)
LEFT JOIN names USING (artist_id)
LEFT JOIN places USING (artist_id)
LEFT JOIN positions USING (artist_id)
