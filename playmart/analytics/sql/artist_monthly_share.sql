SELECT date_trunc('month', start_time)::DATE AS month_start, artist_id, count(*) AS n_plays,
       count(*) FILTER (level = 'paid') AS n_paid, sum(longest)::BIGINT AS seconds,
       sum(longest) / nullif(sum(sum(longest)) OVER (PARTITION BY month_start), 0) AS share
FROM songplays JOIN (SELECT song_id, max(seconds) AS longest FROM records GROUP BY ALL) USING (song_id)
WHERE artist_id IS NOT NULL
GROUP BY month_start, artist_id
