-- keyed_load_report
WITH per_key AS (SELECT patient_id, COUNT(*) AS rows FROM patient_rows GROUP BY patient_id),
marked AS (SELECT p.*, EXISTS (SELECT 1 FROM patient_documents d WHERE d.patient_id IS NOT DISTINCT FROM p.patient_id) AS stored FROM per_key p)
SELECT CAST(SUM(rows) AS BIGINT) AS n_input, COUNT(*) FILTER (WHERE NOT stored) AS n_inserted,
       CAST(SUM(rows) AS BIGINT) - COUNT(*) FILTER (WHERE NOT stored) AS n_skipped,
       CAST(COALESCE(SUM(rows) FILTER (WHERE stored), 0) AS BIGINT) AS n_existing,
       CAST(COALESCE(SUM(rows - 1) FILTER (WHERE NOT stored), 0) AS BIGINT) AS n_repeated
FROM marked
