SELECT fact.*,
       (SELECT min(title) FROM records WHERE song_id = fact.song_id) AS title,
       (SELECT min(artist_name) FROM records WHERE artist_id = fact.artist_id) AS artist_name,
       (SELECT min(gender) FROM events WHERE userid::VARCHAR = fact.user_id) AS gender,
       year(start_time)::INTEGER AS year, month(start_time)::INTEGER AS month,
       dayofweek(start_time)::INTEGER AS weekday
FROM songplays AS fact
