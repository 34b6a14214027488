-- delivery_file_summary
SELECT source_file,
       COUNT(*) AS n_rows,
       COUNT(DISTINCT line_no) AS n_lines,
       COUNT(*) - COUNT(DISTINCT line_no) AS n_copies,
       MIN(line_no) AS first_line,
       MAX(line_no) AS last_line,
       CAST(MAX(line_no) AS BIGINT) - MIN(line_no) + 1 - COUNT(DISTINCT line_no) AS n_gap_lines,
       MIN(received_at) AS first_received_at,
       MAX(received_at) AS last_received_at
FROM patient_rows
GROUP BY source_file
