WITH found AS (
    SELECT match_rule, play_no,
           count(DISTINCT song_id) FILTER (
               CASE match_rule
                   WHEN 'exact' THEN length = duration
                   WHEN 'whole_seconds' THEN round(length) = round(duration)
                   WHEN 'within_2s' THEN abs(length - duration) <= 2
                   ELSE true
               END
           ) AS n_songs
    FROM unnest(['exact', 'whole_seconds', 'within_2s', 'any_length']) AS rules (match_rule)
    LEFT JOIN (SELECT row_number() OVER () AS play_no, artist, song, length FROM plays) ON true
    LEFT JOIN records USING (artist, song)
    GROUP BY ALL
)
SELECT match_rule, count(play_no) AS n_events, count(*) FILTER (n_songs > 0) AS n_matched,
       count(*) FILTER (n_songs > 1) AS n_ambiguous, sum(n_songs)::BIGINT AS n_pairs
FROM found GROUP BY ALL
