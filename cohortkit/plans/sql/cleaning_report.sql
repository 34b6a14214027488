-- cleaning_report
WITH grouped AS (
    SELECT *, COUNT(*) AS copies FROM patient_rows GROUP BY ALL
), flags AS (
    SELECT *, (patient_id IS NOT NULL AND age IS NOT NULL AND sex IS NOT NULL AND dx_hypertension IS NOT NULL AND dx_type2_diabetes IS NOT NULL AND dx_obesity IS NOT NULL AND dx_heart_failure IS NOT NULL AND dx_hyperlipidemia IS NOT NULL AND dx_atrial_fibrillation IS NOT NULL AND dx_ckd_stage3 IS NOT NULL AND dx_covid19_long IS NOT NULL AND dx_hypothyroidism IS NOT NULL AND dx_migraine IS NOT NULL AND dx_sleep_apnea IS NOT NULL AND dx_gout IS NOT NULL AND source_file IS NOT NULL AND line_no IS NOT NULL AND recorded_at IS NOT NULL AND received_at IS NOT NULL AND NOT isnan(age)) AS complete FROM grouped
)
SELECT CAST(SUM(copies) AS BIGINT) AS n_raw, COUNT(*) AS n_distinct,
       CAST(SUM(copies) FILTER (WHERE complete) AS BIGINT) AS n_complete,
       COUNT(*) FILTER (WHERE complete) AS n_clean,
       (SELECT COUNT(DISTINCT patient_id) FROM flags WHERE complete) AS n_clean_keys,
       (SELECT COUNT(*) FROM (SELECT patient_id FROM flags WHERE complete GROUP BY patient_id HAVING COUNT(*) > 1)) AS n_repeat_keys
FROM flags
