-- Shared relations: the archived JSON records, checked cell by cell, and the rows that the loads accept.
staging_columns AS (
    SELECT 'log' AS dataset, ordinal, column_name, substr(json_path, 3) AS json_key
    FROM log_paths
    JOIN unnest([
        'artist', 'auth', 'firstname', 'gender', 'iteminsession', 'lastname', 'length', 'level', 'location',
        'method', 'page', 'registration', 'sessionid', 'song', 'status', 'ts', 'useragent', 'userid'
    ]) WITH ORDINALITY AS names (column_name, ordinal) USING (ordinal)
    UNION ALL
    SELECT 'song', ordinal, column_name, column_name
    FROM unnest([
        'song_id', 'title', 'num_songs', 'artist_id', 'artist_latitude', 'artist_longitude', 'artist_location',
        'artist_name', 'duration', 'year'
    ]) WITH ORDINALITY AS names (column_name, ordinal)
),
raw_records AS (
    SELECT dataset, file_path, line_no,
           CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS object
    FROM (
        SELECT 'log' AS dataset, file_path, line_no, line_text AS text FROM log_lines
        UNION ALL
        SELECT 'song', file_path, 1, body FROM song_files
    )
    WHERE regexp_matches(text, '[^ \t\r\n]')
),
record_cells AS (
    SELECT dataset, file_path, line_no, ordinal, column_name,
           json_extract_string(object, '$.' || json_key) AS found,
           CASE
               WHEN column_name IN ('iteminsession', 'status', 'num_songs', 'year') THEN 'int'
               WHEN column_name IN ('sessionid', 'ts', 'userid') THEN 'bigint'
               WHEN column_name IN ('length', 'registration', 'artist_latitude', 'artist_longitude', 'duration')
                   THEN 'whole'
               ELSE 'text'
           END AS kind,
           CASE
               WHEN kind = 'text' THEN found
               WHEN kind = 'whole' THEN try_cast(trim(found) AS DECIMAL(18, 0))::VARCHAR
               WHEN NOT regexp_full_match(found, ' *[+-]?[0-9]+ *') THEN NULL
               WHEN kind = 'int' THEN try_cast(found AS INTEGER)::VARCHAR
               ELSE try_cast(found AS BIGINT)::VARCHAR
           END AS converted,
           CASE
               WHEN kind = 'text' AND strlen(found) > 256 THEN 'too_long'
               WHEN converted IS NULL AND regexp_matches(found, '[^ ]') THEN 'bad_number'
           END AS reason
    FROM raw_records JOIN staging_columns USING (dataset)
    WHERE object IS NOT NULL
),
rejected_records AS (
    SELECT dataset, file_path, line_no, NULL AS column_name, 'malformed' AS reason FROM raw_records WHERE object IS NULL
    UNION ALL
    SELECT dataset, file_path, line_no, arg_min(column_name, ordinal), arg_min(reason, ordinal)
    FROM record_cells WHERE reason IS NOT NULL GROUP BY ALL
),
accepted_records AS (
    SELECT dataset, file_path, line_no, list(converted ORDER BY ordinal) AS cell
    FROM record_cells GROUP BY ALL HAVING count(reason) = 0
),
loaded_events AS (
    SELECT file_path, line_no, cell[1] AS artist, cell[2] AS auth, cell[3] AS firstname, cell[4] AS gender,
           cell[5]::INTEGER AS iteminsession, cell[6] AS lastname, cell[7]::DECIMAL(18, 0) AS length,
           cell[8] AS level, cell[9] AS location, cell[10] AS method, cell[11] AS page,
           cell[12]::DECIMAL(18, 0) AS registration, cell[13]::BIGINT AS sessionid, cell[14] AS song,
           cell[15]::INTEGER AS status, cell[16]::BIGINT AS ts, cell[17] AS useragent, cell[18]::BIGINT AS userid
    FROM accepted_records WHERE dataset = 'log'
),
loaded_songs AS (
    SELECT file_path, cell[1] AS song_id, cell[2] AS title, cell[3]::INTEGER AS num_songs, cell[4] AS artist_id,
           cell[5]::DECIMAL(18, 0) AS artist_latitude, cell[6]::DECIMAL(18, 0) AS artist_longitude,
           cell[7] AS artist_location, cell[8] AS artist_name, cell[9]::DECIMAL(18, 0) AS duration,
           cell[10]::INTEGER AS year
    FROM accepted_records WHERE dataset = 'song'
)
