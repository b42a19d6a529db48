SELECT file_path, count(raw.dataset) AS n_records, count(reason) AS n_rejected,
       min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line, n_rejected = 0 AS committed,
       CASE WHEN committed THEN n_records ELSE 0 END AS rows_loaded
FROM log_lines
LEFT JOIN (FROM raw_records WHERE dataset = 'log') AS raw USING (file_path, line_no)
LEFT JOIN (FROM rejected_records WHERE dataset = 'log') USING (file_path, line_no)
GROUP BY file_path
