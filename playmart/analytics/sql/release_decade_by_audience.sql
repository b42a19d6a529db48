SELECT level, decade, count(*) AS n_plays, count(*) / sum(count(*)) OVER (PARTITION BY level) AS share
FROM songplays
LEFT JOIN (SELECT song_id, min(year) // 10 * 10 AS decade FROM records WHERE year > 0 GROUP BY ALL) USING (song_id)
GROUP BY level, decade
