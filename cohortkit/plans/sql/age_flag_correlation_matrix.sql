-- age_flag_correlation_matrix
WITH clean AS (
    SELECT patient_id, CAST(TRUNC(age) AS INTEGER) AS age, sex, dx_hypertension, dx_type2_diabetes, dx_obesity, dx_heart_failure, dx_hyperlipidemia, dx_atrial_fibrillation, dx_ckd_stage3, dx_covid19_long, dx_hypothyroidism, dx_migraine, dx_sleep_apnea, dx_gout,
           source_file, line_no, recorded_at, received_at
    FROM (SELECT DISTINCT * FROM patient_rows) AS distinct_rows
    WHERE patient_id IS NOT NULL AND age IS NOT NULL AND sex IS NOT NULL AND dx_hypertension IS NOT NULL AND dx_type2_diabetes IS NOT NULL AND dx_obesity IS NOT NULL AND dx_heart_failure IS NOT NULL AND dx_hyperlipidemia IS NOT NULL AND dx_atrial_fibrillation IS NOT NULL AND dx_ckd_stage3 IS NOT NULL AND dx_covid19_long IS NOT NULL AND dx_hypothyroidism IS NOT NULL AND dx_migraine IS NOT NULL AND dx_sleep_apnea IS NOT NULL AND dx_gout IS NOT NULL AND source_file IS NOT NULL AND line_no IS NOT NULL AND recorded_at IS NOT NULL AND received_at IS NOT NULL AND NOT isnan(age)
)
SELECT 'age' AS col_a, 'age' AS col_b, CASE WHEN var_pop(age) > 0 THEN 1.0 END::DOUBLE AS r FROM clean
UNION ALL
SELECT 'age' AS col_a, 'dx_hypertension' AS col_b, CASE WHEN var_pop(age) > 0 AND var_pop(dx_hypertension) > 0 THEN corr(age, dx_hypertension) END AS r FROM clean
UNION ALL
SELECT 'age' AS col_a, 'dx_type2_diabetes' AS col_b, CASE WHEN var_pop(age) > 0 AND var_pop(dx_type2_diabetes) > 0 THEN corr(age, dx_type2_diabetes) END AS r FROM clean
UNION ALL
SELECT 'age' AS col_a, 'dx_obesity' AS col_b, CASE WHEN var_pop(age) > 0 AND var_pop(dx_obesity) > 0 THEN corr(age, dx_obesity) END AS r FROM clean
UNION ALL
SELECT 'age' AS col_a, 'dx_heart_failure' AS col_b, CASE WHEN var_pop(age) > 0 AND var_pop(dx_heart_failure) > 0 THEN corr(age, dx_heart_failure) END AS r FROM clean
UNION ALL
SELECT 'dx_hypertension' AS col_a, 'age' AS col_b, CASE WHEN var_pop(dx_hypertension) > 0 AND var_pop(age) > 0 THEN corr(dx_hypertension, age) END AS r FROM clean
UNION ALL
SELECT 'dx_hypertension' AS col_a, 'dx_hypertension' AS col_b, CASE WHEN var_pop(dx_hypertension) > 0 THEN 1.0 END::DOUBLE AS r FROM clean
UNION ALL
SELECT 'dx_hypertension' AS col_a, 'dx_type2_diabetes' AS col_b, CASE WHEN var_pop(dx_hypertension) > 0 AND var_pop(dx_type2_diabetes) > 0 THEN corr(dx_hypertension, dx_type2_diabetes) END AS r FROM clean
UNION ALL
SELECT 'dx_hypertension' AS col_a, 'dx_obesity' AS col_b, CASE WHEN var_pop(dx_hypertension) > 0 AND var_pop(dx_obesity) > 0 THEN corr(dx_hypertension, dx_obesity) END AS r FROM clean
UNION ALL
SELECT 'dx_hypertension' AS col_a, 'dx_heart_failure' AS col_b, CASE WHEN var_pop(dx_hypertension) > 0 AND var_pop(dx_heart_failure) > 0 THEN corr(dx_hypertension, dx_heart_failure) END AS r FROM clean
UNION ALL
SELECT 'dx_type2_diabetes' AS col_a, 'age' AS col_b, CASE WHEN var_pop(dx_type2_diabetes) > 0 AND var_pop(age) > 0 THEN corr(dx_type2_diabetes, age) END AS r FROM clean
UNION ALL
SELECT 'dx_type2_diabetes' AS col_a, 'dx_hypertension' AS col_b, CASE WHEN var_pop(dx_type2_diabetes) > 0 AND var_pop(dx_hypertension) > 0 THEN corr(dx_type2_diabetes, dx_hypertension) END AS r FROM clean
UNION ALL
SELECT 'dx_type2_diabetes' AS col_a, 'dx_type2_diabetes' AS col_b, CASE WHEN var_pop(dx_type2_diabetes) > 0 THEN 1.0 END::DOUBLE AS r FROM clean
UNION ALL
SELECT 'dx_type2_diabetes' AS col_a, 'dx_obesity' AS col_b, CASE WHEN var_pop(dx_type2_diabetes) > 0 AND var_pop(dx_obesity) > 0 THEN corr(dx_type2_diabetes, dx_obesity) END AS r FROM clean
UNION ALL
SELECT 'dx_type2_diabetes' AS col_a, 'dx_heart_failure' AS col_b, CASE WHEN var_pop(dx_type2_diabetes) > 0 AND var_pop(dx_heart_failure) > 0 THEN corr(dx_type2_diabetes, dx_heart_failure) END AS r FROM clean
UNION ALL
SELECT 'dx_obesity' AS col_a, 'age' AS col_b, CASE WHEN var_pop(dx_obesity) > 0 AND var_pop(age) > 0 THEN corr(dx_obesity, age) END AS r FROM clean
UNION ALL
SELECT 'dx_obesity' AS col_a, 'dx_hypertension' AS col_b, CASE WHEN var_pop(dx_obesity) > 0 AND var_pop(dx_hypertension) > 0 THEN corr(dx_obesity, dx_hypertension) END AS r FROM clean
UNION ALL
SELECT 'dx_obesity' AS col_a, 'dx_type2_diabetes' AS col_b, CASE WHEN var_pop(dx_obesity) > 0 AND var_pop(dx_type2_diabetes) > 0 THEN corr(dx_obesity, dx_type2_diabetes) END AS r FROM clean
UNION ALL
SELECT 'dx_obesity' AS col_a, 'dx_obesity' AS col_b, CASE WHEN var_pop(dx_obesity) > 0 THEN 1.0 END::DOUBLE AS r FROM clean
UNION ALL
SELECT 'dx_obesity' AS col_a, 'dx_heart_failure' AS col_b, CASE WHEN var_pop(dx_obesity) > 0 AND var_pop(dx_heart_failure) > 0 THEN corr(dx_obesity, dx_heart_failure) END AS r FROM clean
UNION ALL
SELECT 'dx_heart_failure' AS col_a, 'age' AS col_b, CASE WHEN var_pop(dx_heart_failure) > 0 AND var_pop(age) > 0 THEN corr(dx_heart_failure, age) END AS r FROM clean
UNION ALL
SELECT 'dx_heart_failure' AS col_a, 'dx_hypertension' AS col_b, CASE WHEN var_pop(dx_heart_failure) > 0 AND var_pop(dx_hypertension) > 0 THEN corr(dx_heart_failure, dx_hypertension) END AS r FROM clean
UNION ALL
SELECT 'dx_heart_failure' AS col_a, 'dx_type2_diabetes' AS col_b, CASE WHEN var_pop(dx_heart_failure) > 0 AND var_pop(dx_type2_diabetes) > 0 THEN corr(dx_heart_failure, dx_type2_diabetes) END AS r FROM clean
UNION ALL
SELECT 'dx_heart_failure' AS col_a, 'dx_obesity' AS col_b, CASE WHEN var_pop(dx_heart_failure) > 0 AND var_pop(dx_obesity) > 0 THEN corr(dx_heart_failure, dx_obesity) END AS r FROM clean
UNION ALL
SELECT 'dx_heart_failure' AS col_a, 'dx_heart_failure' AS col_b, CASE WHEN var_pop(dx_heart_failure) > 0 THEN 1.0 END::DOUBLE AS r FROM clean
