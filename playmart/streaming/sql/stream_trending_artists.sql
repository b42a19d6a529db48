WITH windowed AS (
    SELECT time_bucket(INTERVAL 6 HOUR, instant) - to_hours(unnest([0, 6, 12, 18])) AS window_start, artist
    FROM (SELECT DISTINCT userid, instant, artist, song FROM plays)
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, artist))::INTEGER AS place,
       artist, count(*) AS n_plays
FROM windowed GROUP BY window_start, artist QUALIFY place <= 10
