-- store_summary_report
SELECT 'total' AS metric, NULL::VARCHAR AS grp, COUNT(*)::DOUBLE AS value FROM patient_documents
UNION ALL SELECT 'mean_age', NULL, AVG(CASE WHEN NOT isnan(age) THEN age END) FROM patient_documents
UNION ALL SELECT 'by_sex', sex, COUNT(*)::DOUBLE FROM patient_documents GROUP BY sex
