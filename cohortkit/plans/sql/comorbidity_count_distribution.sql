-- comorbidity_count_distribution
WITH clean AS (
    SELECT patient_id, CAST(TRUNC(age) AS INTEGER) AS age, sex, dx_hypertension, dx_type2_diabetes, dx_obesity, dx_heart_failure, dx_hyperlipidemia, dx_atrial_fibrillation, dx_ckd_stage3, dx_covid19_long, dx_hypothyroidism, dx_migraine, dx_sleep_apnea, dx_gout,
           source_file, line_no, recorded_at, received_at
    FROM (SELECT DISTINCT * FROM patient_rows) AS distinct_rows
    WHERE patient_id IS NOT NULL AND age IS NOT NULL AND sex IS NOT NULL AND dx_hypertension IS NOT NULL AND dx_type2_diabetes IS NOT NULL AND dx_obesity IS NOT NULL AND dx_heart_failure IS NOT NULL AND dx_hyperlipidemia IS NOT NULL AND dx_atrial_fibrillation IS NOT NULL AND dx_ckd_stage3 IS NOT NULL AND dx_covid19_long IS NOT NULL AND dx_hypothyroidism IS NOT NULL AND dx_migraine IS NOT NULL AND dx_sleep_apnea IS NOT NULL AND dx_gout IS NOT NULL AND source_file IS NOT NULL AND line_no IS NOT NULL AND recorded_at IS NOT NULL AND received_at IS NOT NULL AND NOT isnan(age)
)
SELECT CAST((CAST(dx_hypertension = 1 AS INTEGER) + CAST(dx_type2_diabetes = 1 AS INTEGER) + CAST(dx_obesity = 1 AS INTEGER) + CAST(dx_heart_failure = 1 AS INTEGER) + CAST(dx_hyperlipidemia = 1 AS INTEGER) + CAST(dx_atrial_fibrillation = 1 AS INTEGER) + CAST(dx_ckd_stage3 = 1 AS INTEGER) + CAST(dx_covid19_long = 1 AS INTEGER) + CAST(dx_hypothyroidism = 1 AS INTEGER) + CAST(dx_migraine = 1 AS INTEGER) + CAST(dx_sleep_apnea = 1 AS INTEGER) + CAST(dx_gout = 1 AS INTEGER)) AS INTEGER) AS n_flags,
       COUNT(*) AS n_rows, COUNT(*)::DOUBLE / (SELECT COUNT(*) FROM clean) AS share
FROM clean GROUP BY 1
