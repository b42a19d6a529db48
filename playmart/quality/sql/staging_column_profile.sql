WITH profiles AS (
    SELECT 'log_events' AS table_name, *
    FROM (
        UNPIVOT (
            SELECT {
                is_text: typeof(min(COLUMNS(*))) = 'VARCHAR', n_rows: count(*), n_values: count(COLUMNS(*)),
                n_distinct: count(DISTINCT COLUMNS(*)), sizes: coalesce(list(strlen(COLUMNS(*)::VARCHAR)), [])
            }
            FROM (SELECT * EXCLUDE (log_day) FROM log_events)
        ) ON COLUMNS(*) INTO NAME column_name VALUE profile
    )
    UNION ALL
    SELECT 'song_records', *
    FROM (
        UNPIVOT (
            SELECT {
                is_text: typeof(min(COLUMNS(*))) = 'VARCHAR', n_rows: count(*), n_values: count(COLUMNS(*)),
                n_distinct: count(DISTINCT COLUMNS(*)), sizes: coalesce(list(strlen(COLUMNS(*)::VARCHAR)), [])
            }
            FROM song_records
        ) ON COLUMNS(*) INTO NAME column_name VALUE profile
    )
)
SELECT table_name, column_name, profile.n_rows, profile.n_rows - profile.n_values AS n_null, profile.n_distinct,
       CASE WHEN profile.is_text THEN len([size FOR size IN profile.sizes IF size = 0]) END AS n_empty,
       CASE WHEN profile.is_text THEN len([size FOR size IN profile.sizes IF size > 256]) END AS n_too_long,
       CASE WHEN profile.is_text THEN list_max(profile.sizes)::INTEGER END AS max_bytes
FROM profiles
