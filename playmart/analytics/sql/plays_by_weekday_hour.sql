SELECT (slot // 24)::INTEGER AS weekday, (slot % 24)::INTEGER AS hour, count(user_id) AS n_plays,
       count(*) FILTER (level = 'free') AS n_free, count(*) FILTER (level = 'paid') AS n_paid,
       count(DISTINCT user_id) AS n_users
FROM range(168) AS slots (slot)
LEFT JOIN songplays ON slot = dayofweek(start_time) * 24 + hour(start_time)
GROUP BY slot
