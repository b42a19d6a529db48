SELECT start_time, hour(start_time)::INTEGER AS hour, day(start_time)::INTEGER AS day,
       weekofyear(start_time)::INTEGER AS week, month(start_time)::INTEGER AS month,
       year(start_time)::INTEGER AS year, dayofweek(start_time)::INTEGER AS weekday
FROM times
