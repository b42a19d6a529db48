SELECT date_trunc('hour', instant) AS hour_start, count(*) FILTER (NOT is_late) AS n_events,
       count(*) FILTER (NOT is_late AND page = 'NextSong') AS n_plays,
       count(*) FILTER (NOT is_late AND status >= 400) AS n_errors, count(*) FILTER (is_late) AS n_late
FROM (SELECT *, log_day - instant::DATE > 2 AS is_late FROM events WHERE ts IS NOT NULL)
GROUP BY ALL
