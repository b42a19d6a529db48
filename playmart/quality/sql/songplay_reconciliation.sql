WITH classified AS (
    SELECT log_day,
           CASE
               WHEN page IS DISTINCT FROM 'NextSong' THEN 'other_page'
               WHEN artist IS NULL OR song IS NULL OR seconds IS NULL THEN 'incomplete'
               WHEN is_known IS NULL THEN 'unmatched'
               WHEN ts IS NULL OR userid IS NULL THEN 'rejected'
               ELSE 'loaded'
           END AS outcome
    FROM events
    LEFT JOIN (SELECT DISTINCT artist, song, seconds, true AS is_known FROM records) USING (artist, song, seconds)
)
SELECT log_day, count(*) AS n_events,
       count(*) FILTER (outcome = 'other_page') AS n_other_page,
       count(*) FILTER (outcome = 'incomplete') AS n_incomplete,
       count(*) FILTER (outcome = 'unmatched') AS n_unmatched,
       count(*) FILTER (outcome = 'rejected') AS n_rejected,
       count(*) FILTER (outcome = 'loaded') AS n_loaded,
       n_loaded / nullif(n_events - n_other_page, 0) AS loaded_share
FROM classified GROUP BY log_day
