SELECT location, (row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, artist_id))::INTEGER AS place,
       artist_id, count(*) AS n_plays, count(*) / sum(count(*)) OVER (PARTITION BY location) AS share
FROM songplays
WHERE location IS NOT NULL AND artist_id IS NOT NULL
GROUP BY location, artist_id QUALIFY place <= 5
