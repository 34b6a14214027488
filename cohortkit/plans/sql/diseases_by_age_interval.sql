-- diseases_by_age_interval
WITH clean AS (
    SELECT patient_id, CAST(TRUNC(age) AS INTEGER) AS age, sex, dx_hypertension, dx_type2_diabetes, dx_obesity, dx_heart_failure, dx_hyperlipidemia, dx_atrial_fibrillation, dx_ckd_stage3, dx_covid19_long, dx_hypothyroidism, dx_migraine, dx_sleep_apnea, dx_gout,
           source_file, line_no, recorded_at, received_at
    FROM (SELECT DISTINCT * FROM patient_rows) AS distinct_rows
    WHERE patient_id IS NOT NULL AND age IS NOT NULL AND sex IS NOT NULL AND dx_hypertension IS NOT NULL AND dx_type2_diabetes IS NOT NULL AND dx_obesity IS NOT NULL AND dx_heart_failure IS NOT NULL AND dx_hyperlipidemia IS NOT NULL AND dx_atrial_fibrillation IS NOT NULL AND dx_ckd_stage3 IS NOT NULL AND dx_covid19_long IS NOT NULL AND dx_hypothyroidism IS NOT NULL AND dx_migraine IS NOT NULL AND dx_sleep_apnea IS NOT NULL AND dx_gout IS NOT NULL AND source_file IS NOT NULL AND line_no IS NOT NULL AND recorded_at IS NOT NULL AND received_at IS NOT NULL AND NOT isnan(age)
)
, intervals AS (
    SELECT * FROM (VALUES (0, 20, '(0, 20]'), (20, 40, '(20, 40]'), (40, 60, '(40, 60]'), (60, 80, '(60, 80]'), (80, 101, '(80, 101]')) AS v(lo, hi, age_group)
)
SELECT i.age_group, CAST(COALESCE(SUM(c.dx_hypertension), 0) AS BIGINT) AS dx_hypertension, CAST(COALESCE(SUM(c.dx_obesity), 0) AS BIGINT) AS dx_obesity
FROM intervals i LEFT JOIN clean c ON c.age > i.lo AND c.age <= i.hi
GROUP BY i.age_group, i.lo ORDER BY i.lo
