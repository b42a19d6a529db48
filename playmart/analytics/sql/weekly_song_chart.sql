WITH chart AS (
    SELECT date_trunc('week', start_time)::DATE AS week_start,
           (row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, song_id))::INTEGER AS place,
           song_id, count(*) AS n_plays, count(DISTINCT user_id) AS n_users
    FROM songplays WHERE song_id IS NOT NULL GROUP BY week_start, song_id QUALIFY place <= 20
)
SELECT chart.*, earlier.place AS previous_place
FROM chart
LEFT JOIN chart AS earlier ON earlier.song_id = chart.song_id AND earlier.week_start = chart.week_start - 7
