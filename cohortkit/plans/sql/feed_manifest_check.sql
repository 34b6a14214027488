-- feed_manifest_check
WITH lines AS (
    SELECT DISTINCT source_file, line_no FROM patient_rows
), files AS (
    SELECT file_name FROM feed_file_manifest UNION SELECT source_file FROM patient_rows
), counted AS (
    SELECT f.file_name, m.line_count, m.file_name IS NOT NULL AS listed,
           (SELECT COUNT(*) FROM lines l WHERE l.source_file = f.file_name) AS n_arrived,
           (SELECT COUNT(*) FROM lines l WHERE l.source_file = f.file_name AND l.line_no BETWEEN 1 AND m.line_count) AS n_inside
    FROM files f LEFT JOIN feed_file_manifest m ON m.file_name = f.file_name
)
SELECT file_name, line_count, n_arrived,
       CASE WHEN line_count IS NOT NULL THEN GREATEST(line_count, 0) - n_inside END AS n_missing,
       CASE WHEN line_count IS NOT NULL THEN n_arrived - n_inside END AS n_surplus,
       CASE WHEN NOT listed THEN 'unlisted'
            WHEN n_arrived = 0 AND line_count IS DISTINCT FROM 0 THEN 'lost'
            WHEN line_count IS NULL THEN 'uncounted'
            WHEN line_count > n_inside THEN 'short'
            WHEN n_arrived > n_inside THEN 'surplus'
            ELSE 'complete' END AS status
FROM counted
