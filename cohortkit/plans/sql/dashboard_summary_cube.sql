-- dashboard_summary_cube
WITH clean AS (
    SELECT * REPLACE (CAST(TRUNC(age) AS INTEGER) AS age) FROM (SELECT DISTINCT * FROM patient_rows)
    WHERE NOT isnan(age) AND patient_id IS NOT NULL AND sex IS NOT NULL AND source_file IS NOT NULL AND line_no IS NOT NULL
      AND recorded_at IS NOT NULL AND received_at IS NOT NULL
      AND dx_hypertension IS NOT NULL AND dx_type2_diabetes IS NOT NULL AND dx_obesity IS NOT NULL AND dx_heart_failure IS NOT NULL
      AND dx_hyperlipidemia IS NOT NULL AND dx_atrial_fibrillation IS NOT NULL AND dx_ckd_stage3 IS NOT NULL AND dx_covid19_long IS NOT NULL
      AND dx_hypothyroidism IS NOT NULL AND dx_migraine IS NOT NULL AND dx_sleep_apnea IS NOT NULL AND dx_gout IS NOT NULL
), banded AS (
    SELECT *, strftime(recorded_at, '%Y-%m') AS month,
           CASE WHEN age < 30 THEN 'Under 30' WHEN age < 50 THEN '30-50' WHEN age < 70 THEN '50-70' ELSE '70+' END AS age_group
    FROM clean
)
SELECT month, sex, age_group, COUNT(*) AS n,
       CAST(SUM(dx_hypertension) AS BIGINT) AS dx_hypertension, CAST(SUM(dx_type2_diabetes) AS BIGINT) AS dx_type2_diabetes, CAST(SUM(dx_obesity) AS BIGINT) AS dx_obesity, CAST(SUM(dx_heart_failure) AS BIGINT) AS dx_heart_failure, CAST(SUM(dx_hyperlipidemia) AS BIGINT) AS dx_hyperlipidemia, CAST(SUM(dx_atrial_fibrillation) AS BIGINT) AS dx_atrial_fibrillation, CAST(SUM(dx_ckd_stage3) AS BIGINT) AS dx_ckd_stage3, CAST(SUM(dx_covid19_long) AS BIGINT) AS dx_covid19_long, CAST(SUM(dx_hypothyroidism) AS BIGINT) AS dx_hypothyroidism, CAST(SUM(dx_migraine) AS BIGINT) AS dx_migraine, CAST(SUM(dx_sleep_apnea) AS BIGINT) AS dx_sleep_apnea, CAST(SUM(dx_gout) AS BIGINT) AS dx_gout
FROM banded GROUP BY CUBE (month, sex, age_group)
