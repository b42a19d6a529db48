WITH played AS (
    SELECT DISTINCT userid, ts, artist, song, seconds FROM plays WHERE ts IS NOT NULL AND seconds > 0
),
changes (moment, step) AS (
    SELECT ts, 1 FROM played UNION ALL SELECT ts + seconds::HUGEINT * 1000, -1 FROM played
),
starts AS (
    SELECT moment, sum(step) OVER (ORDER BY moment) AS running FROM changes QUALIFY step = 1
)
SELECT epoch_ms(moment::BIGINT)::DATE AS play_date, count(*) AS n_started, max(running)::BIGINT AS peak,
       first(moment ORDER BY running DESC, moment)::BIGINT AS peak_ts
FROM starts GROUP BY ALL
