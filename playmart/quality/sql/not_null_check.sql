SELECT * EXCLUDE (first_day),
       CASE WHEN user_id IS NOT NULL THEN 'start_time' WHEN start_time IS NOT NULL THEN 'user_id' ELSE 'both' END
           AS violated
FROM matches WHERE start_time IS NULL OR user_id IS NULL
