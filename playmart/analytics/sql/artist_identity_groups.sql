WITH RECURSIVE names AS (
    SELECT DISTINCT artist_id, nullif(lower(trim(artist_name, ' ')), '') AS name
    FROM records WHERE artist_id IS NOT NULL
),
reachable (artist_id, other_id) AS (
    SELECT artist_id, artist_id FROM names
    UNION
    SELECT reachable.artist_id, far.artist_id
    FROM reachable JOIN names AS near ON near.artist_id = other_id JOIN names AS far ON far.name = near.name
)
SELECT artist_id, min(other_id) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
