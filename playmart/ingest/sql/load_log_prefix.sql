SELECT prefix, file_path, count(*) AS n_records
FROM log_lines
JOIN unnest(['log_data', 'log_data/', 'log_data/2021/02/2021-02-0', 'log_data/2019']) AS prefixes (prefix)
    ON starts_with(file_path, prefix)
WHERE regexp_matches(line_text, '[^ \t\r\n]')
GROUP BY ALL
