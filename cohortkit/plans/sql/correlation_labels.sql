-- correlation_labels
SELECT col_a, col_b, r, CASE WHEN r IS NOT NULL THEN printf('%.2f', r) END AS r_label FROM (SELECT 'dx_hypertension' AS col_a, 'dx_type2_diabetes' AS col_b, CASE WHEN var_pop(COALESCE(dx_hypertension,0)) > 0 AND var_pop(COALESCE(dx_type2_diabetes,0)) > 0 THEN corr(COALESCE(dx_hypertension,0), COALESCE(dx_type2_diabetes,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_hypertension' AS col_a, 'dx_obesity' AS col_b, CASE WHEN var_pop(COALESCE(dx_hypertension,0)) > 0 AND var_pop(COALESCE(dx_obesity,0)) > 0 THEN corr(COALESCE(dx_hypertension,0), COALESCE(dx_obesity,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_hypertension' AS col_a, 'dx_heart_failure' AS col_b, CASE WHEN var_pop(COALESCE(dx_hypertension,0)) > 0 AND var_pop(COALESCE(dx_heart_failure,0)) > 0 THEN corr(COALESCE(dx_hypertension,0), COALESCE(dx_heart_failure,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_hypertension' AS col_a, 'dx_hyperlipidemia' AS col_b, CASE WHEN var_pop(COALESCE(dx_hypertension,0)) > 0 AND var_pop(COALESCE(dx_hyperlipidemia,0)) > 0 THEN corr(COALESCE(dx_hypertension,0), COALESCE(dx_hyperlipidemia,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_hypertension' AS col_a, 'dx_atrial_fibrillation' AS col_b, CASE WHEN var_pop(COALESCE(dx_hypertension,0)) > 0 AND var_pop(COALESCE(dx_atrial_fibrillation,0)) > 0 THEN corr(COALESCE(dx_hypertension,0), COALESCE(dx_atrial_fibrillation,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_hypertension' AS col_a, 'dx_ckd_stage3' AS col_b, CASE WHEN var_pop(COALESCE(dx_hypertension,0)) > 0 AND var_pop(COALESCE(dx_ckd_stage3,0)) > 0 THEN corr(COALESCE(dx_hypertension,0), COALESCE(dx_ckd_stage3,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_hypertension' AS col_a, 'dx_covid19_long' AS col_b, CASE WHEN var_pop(COALESCE(dx_hypertension,0)) > 0 AND var_pop(COALESCE(dx_covid19_long,0)) > 0 THEN corr(COALESCE(dx_hypertension,0), COALESCE(dx_covid19_long,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_hypertension' AS col_a, 'dx_hypothyroidism' AS col_b, CASE WHEN var_pop(COALESCE(dx_hypertension,0)) > 0 AND var_pop(COALESCE(dx_hypothyroidism,0)) > 0 THEN corr(COALESCE(dx_hypertension,0), COALESCE(dx_hypothyroidism,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_hypertension' AS col_a, 'dx_migraine' AS col_b, CASE WHEN var_pop(COALESCE(dx_hypertension,0)) > 0 AND var_pop(COALESCE(dx_migraine,0)) > 0 THEN corr(COALESCE(dx_hypertension,0), COALESCE(dx_migraine,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_hypertension' AS col_a, 'dx_sleep_apnea' AS col_b, CASE WHEN var_pop(COALESCE(dx_hypertension,0)) > 0 AND var_pop(COALESCE(dx_sleep_apnea,0)) > 0 THEN corr(COALESCE(dx_hypertension,0), COALESCE(dx_sleep_apnea,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_hypertension' AS col_a, 'dx_gout' AS col_b, CASE WHEN var_pop(COALESCE(dx_hypertension,0)) > 0 AND var_pop(COALESCE(dx_gout,0)) > 0 THEN corr(COALESCE(dx_hypertension,0), COALESCE(dx_gout,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_type2_diabetes' AS col_a, 'dx_obesity' AS col_b, CASE WHEN var_pop(COALESCE(dx_type2_diabetes,0)) > 0 AND var_pop(COALESCE(dx_obesity,0)) > 0 THEN corr(COALESCE(dx_type2_diabetes,0), COALESCE(dx_obesity,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_type2_diabetes' AS col_a, 'dx_heart_failure' AS col_b, CASE WHEN var_pop(COALESCE(dx_type2_diabetes,0)) > 0 AND var_pop(COALESCE(dx_heart_failure,0)) > 0 THEN corr(COALESCE(dx_type2_diabetes,0), COALESCE(dx_heart_failure,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_type2_diabetes' AS col_a, 'dx_hyperlipidemia' AS col_b, CASE WHEN var_pop(COALESCE(dx_type2_diabetes,0)) > 0 AND var_pop(COALESCE(dx_hyperlipidemia,0)) > 0 THEN corr(COALESCE(dx_type2_diabetes,0), COALESCE(dx_hyperlipidemia,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_type2_diabetes' AS col_a, 'dx_atrial_fibrillation' AS col_b, CASE WHEN var_pop(COALESCE(dx_type2_diabetes,0)) > 0 AND var_pop(COALESCE(dx_atrial_fibrillation,0)) > 0 THEN corr(COALESCE(dx_type2_diabetes,0), COALESCE(dx_atrial_fibrillation,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_type2_diabetes' AS col_a, 'dx_ckd_stage3' AS col_b, CASE WHEN var_pop(COALESCE(dx_type2_diabetes,0)) > 0 AND var_pop(COALESCE(dx_ckd_stage3,0)) > 0 THEN corr(COALESCE(dx_type2_diabetes,0), COALESCE(dx_ckd_stage3,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_type2_diabetes' AS col_a, 'dx_covid19_long' AS col_b, CASE WHEN var_pop(COALESCE(dx_type2_diabetes,0)) > 0 AND var_pop(COALESCE(dx_covid19_long,0)) > 0 THEN corr(COALESCE(dx_type2_diabetes,0), COALESCE(dx_covid19_long,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_type2_diabetes' AS col_a, 'dx_hypothyroidism' AS col_b, CASE WHEN var_pop(COALESCE(dx_type2_diabetes,0)) > 0 AND var_pop(COALESCE(dx_hypothyroidism,0)) > 0 THEN corr(COALESCE(dx_type2_diabetes,0), COALESCE(dx_hypothyroidism,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_type2_diabetes' AS col_a, 'dx_migraine' AS col_b, CASE WHEN var_pop(COALESCE(dx_type2_diabetes,0)) > 0 AND var_pop(COALESCE(dx_migraine,0)) > 0 THEN corr(COALESCE(dx_type2_diabetes,0), COALESCE(dx_migraine,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_type2_diabetes' AS col_a, 'dx_sleep_apnea' AS col_b, CASE WHEN var_pop(COALESCE(dx_type2_diabetes,0)) > 0 AND var_pop(COALESCE(dx_sleep_apnea,0)) > 0 THEN corr(COALESCE(dx_type2_diabetes,0), COALESCE(dx_sleep_apnea,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_type2_diabetes' AS col_a, 'dx_gout' AS col_b, CASE WHEN var_pop(COALESCE(dx_type2_diabetes,0)) > 0 AND var_pop(COALESCE(dx_gout,0)) > 0 THEN corr(COALESCE(dx_type2_diabetes,0), COALESCE(dx_gout,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_obesity' AS col_a, 'dx_heart_failure' AS col_b, CASE WHEN var_pop(COALESCE(dx_obesity,0)) > 0 AND var_pop(COALESCE(dx_heart_failure,0)) > 0 THEN corr(COALESCE(dx_obesity,0), COALESCE(dx_heart_failure,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_obesity' AS col_a, 'dx_hyperlipidemia' AS col_b, CASE WHEN var_pop(COALESCE(dx_obesity,0)) > 0 AND var_pop(COALESCE(dx_hyperlipidemia,0)) > 0 THEN corr(COALESCE(dx_obesity,0), COALESCE(dx_hyperlipidemia,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_obesity' AS col_a, 'dx_atrial_fibrillation' AS col_b, CASE WHEN var_pop(COALESCE(dx_obesity,0)) > 0 AND var_pop(COALESCE(dx_atrial_fibrillation,0)) > 0 THEN corr(COALESCE(dx_obesity,0), COALESCE(dx_atrial_fibrillation,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_obesity' AS col_a, 'dx_ckd_stage3' AS col_b, CASE WHEN var_pop(COALESCE(dx_obesity,0)) > 0 AND var_pop(COALESCE(dx_ckd_stage3,0)) > 0 THEN corr(COALESCE(dx_obesity,0), COALESCE(dx_ckd_stage3,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_obesity' AS col_a, 'dx_covid19_long' AS col_b, CASE WHEN var_pop(COALESCE(dx_obesity,0)) > 0 AND var_pop(COALESCE(dx_covid19_long,0)) > 0 THEN corr(COALESCE(dx_obesity,0), COALESCE(dx_covid19_long,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_obesity' AS col_a, 'dx_hypothyroidism' AS col_b, CASE WHEN var_pop(COALESCE(dx_obesity,0)) > 0 AND var_pop(COALESCE(dx_hypothyroidism,0)) > 0 THEN corr(COALESCE(dx_obesity,0), COALESCE(dx_hypothyroidism,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_obesity' AS col_a, 'dx_migraine' AS col_b, CASE WHEN var_pop(COALESCE(dx_obesity,0)) > 0 AND var_pop(COALESCE(dx_migraine,0)) > 0 THEN corr(COALESCE(dx_obesity,0), COALESCE(dx_migraine,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_obesity' AS col_a, 'dx_sleep_apnea' AS col_b, CASE WHEN var_pop(COALESCE(dx_obesity,0)) > 0 AND var_pop(COALESCE(dx_sleep_apnea,0)) > 0 THEN corr(COALESCE(dx_obesity,0), COALESCE(dx_sleep_apnea,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_obesity' AS col_a, 'dx_gout' AS col_b, CASE WHEN var_pop(COALESCE(dx_obesity,0)) > 0 AND var_pop(COALESCE(dx_gout,0)) > 0 THEN corr(COALESCE(dx_obesity,0), COALESCE(dx_gout,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_heart_failure' AS col_a, 'dx_hyperlipidemia' AS col_b, CASE WHEN var_pop(COALESCE(dx_heart_failure,0)) > 0 AND var_pop(COALESCE(dx_hyperlipidemia,0)) > 0 THEN corr(COALESCE(dx_heart_failure,0), COALESCE(dx_hyperlipidemia,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_heart_failure' AS col_a, 'dx_atrial_fibrillation' AS col_b, CASE WHEN var_pop(COALESCE(dx_heart_failure,0)) > 0 AND var_pop(COALESCE(dx_atrial_fibrillation,0)) > 0 THEN corr(COALESCE(dx_heart_failure,0), COALESCE(dx_atrial_fibrillation,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_heart_failure' AS col_a, 'dx_ckd_stage3' AS col_b, CASE WHEN var_pop(COALESCE(dx_heart_failure,0)) > 0 AND var_pop(COALESCE(dx_ckd_stage3,0)) > 0 THEN corr(COALESCE(dx_heart_failure,0), COALESCE(dx_ckd_stage3,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_heart_failure' AS col_a, 'dx_covid19_long' AS col_b, CASE WHEN var_pop(COALESCE(dx_heart_failure,0)) > 0 AND var_pop(COALESCE(dx_covid19_long,0)) > 0 THEN corr(COALESCE(dx_heart_failure,0), COALESCE(dx_covid19_long,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_heart_failure' AS col_a, 'dx_hypothyroidism' AS col_b, CASE WHEN var_pop(COALESCE(dx_heart_failure,0)) > 0 AND var_pop(COALESCE(dx_hypothyroidism,0)) > 0 THEN corr(COALESCE(dx_heart_failure,0), COALESCE(dx_hypothyroidism,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_heart_failure' AS col_a, 'dx_migraine' AS col_b, CASE WHEN var_pop(COALESCE(dx_heart_failure,0)) > 0 AND var_pop(COALESCE(dx_migraine,0)) > 0 THEN corr(COALESCE(dx_heart_failure,0), COALESCE(dx_migraine,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_heart_failure' AS col_a, 'dx_sleep_apnea' AS col_b, CASE WHEN var_pop(COALESCE(dx_heart_failure,0)) > 0 AND var_pop(COALESCE(dx_sleep_apnea,0)) > 0 THEN corr(COALESCE(dx_heart_failure,0), COALESCE(dx_sleep_apnea,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_heart_failure' AS col_a, 'dx_gout' AS col_b, CASE WHEN var_pop(COALESCE(dx_heart_failure,0)) > 0 AND var_pop(COALESCE(dx_gout,0)) > 0 THEN corr(COALESCE(dx_heart_failure,0), COALESCE(dx_gout,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_hyperlipidemia' AS col_a, 'dx_atrial_fibrillation' AS col_b, CASE WHEN var_pop(COALESCE(dx_hyperlipidemia,0)) > 0 AND var_pop(COALESCE(dx_atrial_fibrillation,0)) > 0 THEN corr(COALESCE(dx_hyperlipidemia,0), COALESCE(dx_atrial_fibrillation,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_hyperlipidemia' AS col_a, 'dx_ckd_stage3' AS col_b, CASE WHEN var_pop(COALESCE(dx_hyperlipidemia,0)) > 0 AND var_pop(COALESCE(dx_ckd_stage3,0)) > 0 THEN corr(COALESCE(dx_hyperlipidemia,0), COALESCE(dx_ckd_stage3,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_hyperlipidemia' AS col_a, 'dx_covid19_long' AS col_b, CASE WHEN var_pop(COALESCE(dx_hyperlipidemia,0)) > 0 AND var_pop(COALESCE(dx_covid19_long,0)) > 0 THEN corr(COALESCE(dx_hyperlipidemia,0), COALESCE(dx_covid19_long,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_hyperlipidemia' AS col_a, 'dx_hypothyroidism' AS col_b, CASE WHEN var_pop(COALESCE(dx_hyperlipidemia,0)) > 0 AND var_pop(COALESCE(dx_hypothyroidism,0)) > 0 THEN corr(COALESCE(dx_hyperlipidemia,0), COALESCE(dx_hypothyroidism,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_hyperlipidemia' AS col_a, 'dx_migraine' AS col_b, CASE WHEN var_pop(COALESCE(dx_hyperlipidemia,0)) > 0 AND var_pop(COALESCE(dx_migraine,0)) > 0 THEN corr(COALESCE(dx_hyperlipidemia,0), COALESCE(dx_migraine,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_hyperlipidemia' AS col_a, 'dx_sleep_apnea' AS col_b, CASE WHEN var_pop(COALESCE(dx_hyperlipidemia,0)) > 0 AND var_pop(COALESCE(dx_sleep_apnea,0)) > 0 THEN corr(COALESCE(dx_hyperlipidemia,0), COALESCE(dx_sleep_apnea,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_hyperlipidemia' AS col_a, 'dx_gout' AS col_b, CASE WHEN var_pop(COALESCE(dx_hyperlipidemia,0)) > 0 AND var_pop(COALESCE(dx_gout,0)) > 0 THEN corr(COALESCE(dx_hyperlipidemia,0), COALESCE(dx_gout,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_atrial_fibrillation' AS col_a, 'dx_ckd_stage3' AS col_b, CASE WHEN var_pop(COALESCE(dx_atrial_fibrillation,0)) > 0 AND var_pop(COALESCE(dx_ckd_stage3,0)) > 0 THEN corr(COALESCE(dx_atrial_fibrillation,0), COALESCE(dx_ckd_stage3,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_atrial_fibrillation' AS col_a, 'dx_covid19_long' AS col_b, CASE WHEN var_pop(COALESCE(dx_atrial_fibrillation,0)) > 0 AND var_pop(COALESCE(dx_covid19_long,0)) > 0 THEN corr(COALESCE(dx_atrial_fibrillation,0), COALESCE(dx_covid19_long,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_atrial_fibrillation' AS col_a, 'dx_hypothyroidism' AS col_b, CASE WHEN var_pop(COALESCE(dx_atrial_fibrillation,0)) > 0 AND var_pop(COALESCE(dx_hypothyroidism,0)) > 0 THEN corr(COALESCE(dx_atrial_fibrillation,0), COALESCE(dx_hypothyroidism,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_atrial_fibrillation' AS col_a, 'dx_migraine' AS col_b, CASE WHEN var_pop(COALESCE(dx_atrial_fibrillation,0)) > 0 AND var_pop(COALESCE(dx_migraine,0)) > 0 THEN corr(COALESCE(dx_atrial_fibrillation,0), COALESCE(dx_migraine,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_atrial_fibrillation' AS col_a, 'dx_sleep_apnea' AS col_b, CASE WHEN var_pop(COALESCE(dx_atrial_fibrillation,0)) > 0 AND var_pop(COALESCE(dx_sleep_apnea,0)) > 0 THEN corr(COALESCE(dx_atrial_fibrillation,0), COALESCE(dx_sleep_apnea,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_atrial_fibrillation' AS col_a, 'dx_gout' AS col_b, CASE WHEN var_pop(COALESCE(dx_atrial_fibrillation,0)) > 0 AND var_pop(COALESCE(dx_gout,0)) > 0 THEN corr(COALESCE(dx_atrial_fibrillation,0), COALESCE(dx_gout,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_ckd_stage3' AS col_a, 'dx_covid19_long' AS col_b, CASE WHEN var_pop(COALESCE(dx_ckd_stage3,0)) > 0 AND var_pop(COALESCE(dx_covid19_long,0)) > 0 THEN corr(COALESCE(dx_ckd_stage3,0), COALESCE(dx_covid19_long,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_ckd_stage3' AS col_a, 'dx_hypothyroidism' AS col_b, CASE WHEN var_pop(COALESCE(dx_ckd_stage3,0)) > 0 AND var_pop(COALESCE(dx_hypothyroidism,0)) > 0 THEN corr(COALESCE(dx_ckd_stage3,0), COALESCE(dx_hypothyroidism,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_ckd_stage3' AS col_a, 'dx_migraine' AS col_b, CASE WHEN var_pop(COALESCE(dx_ckd_stage3,0)) > 0 AND var_pop(COALESCE(dx_migraine,0)) > 0 THEN corr(COALESCE(dx_ckd_stage3,0), COALESCE(dx_migraine,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_ckd_stage3' AS col_a, 'dx_sleep_apnea' AS col_b, CASE WHEN var_pop(COALESCE(dx_ckd_stage3,0)) > 0 AND var_pop(COALESCE(dx_sleep_apnea,0)) > 0 THEN corr(COALESCE(dx_ckd_stage3,0), COALESCE(dx_sleep_apnea,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_ckd_stage3' AS col_a, 'dx_gout' AS col_b, CASE WHEN var_pop(COALESCE(dx_ckd_stage3,0)) > 0 AND var_pop(COALESCE(dx_gout,0)) > 0 THEN corr(COALESCE(dx_ckd_stage3,0), COALESCE(dx_gout,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_covid19_long' AS col_a, 'dx_hypothyroidism' AS col_b, CASE WHEN var_pop(COALESCE(dx_covid19_long,0)) > 0 AND var_pop(COALESCE(dx_hypothyroidism,0)) > 0 THEN corr(COALESCE(dx_covid19_long,0), COALESCE(dx_hypothyroidism,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_covid19_long' AS col_a, 'dx_migraine' AS col_b, CASE WHEN var_pop(COALESCE(dx_covid19_long,0)) > 0 AND var_pop(COALESCE(dx_migraine,0)) > 0 THEN corr(COALESCE(dx_covid19_long,0), COALESCE(dx_migraine,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_covid19_long' AS col_a, 'dx_sleep_apnea' AS col_b, CASE WHEN var_pop(COALESCE(dx_covid19_long,0)) > 0 AND var_pop(COALESCE(dx_sleep_apnea,0)) > 0 THEN corr(COALESCE(dx_covid19_long,0), COALESCE(dx_sleep_apnea,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_covid19_long' AS col_a, 'dx_gout' AS col_b, CASE WHEN var_pop(COALESCE(dx_covid19_long,0)) > 0 AND var_pop(COALESCE(dx_gout,0)) > 0 THEN corr(COALESCE(dx_covid19_long,0), COALESCE(dx_gout,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_hypothyroidism' AS col_a, 'dx_migraine' AS col_b, CASE WHEN var_pop(COALESCE(dx_hypothyroidism,0)) > 0 AND var_pop(COALESCE(dx_migraine,0)) > 0 THEN corr(COALESCE(dx_hypothyroidism,0), COALESCE(dx_migraine,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_hypothyroidism' AS col_a, 'dx_sleep_apnea' AS col_b, CASE WHEN var_pop(COALESCE(dx_hypothyroidism,0)) > 0 AND var_pop(COALESCE(dx_sleep_apnea,0)) > 0 THEN corr(COALESCE(dx_hypothyroidism,0), COALESCE(dx_sleep_apnea,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_hypothyroidism' AS col_a, 'dx_gout' AS col_b, CASE WHEN var_pop(COALESCE(dx_hypothyroidism,0)) > 0 AND var_pop(COALESCE(dx_gout,0)) > 0 THEN corr(COALESCE(dx_hypothyroidism,0), COALESCE(dx_gout,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_migraine' AS col_a, 'dx_sleep_apnea' AS col_b, CASE WHEN var_pop(COALESCE(dx_migraine,0)) > 0 AND var_pop(COALESCE(dx_sleep_apnea,0)) > 0 THEN corr(COALESCE(dx_migraine,0), COALESCE(dx_sleep_apnea,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_migraine' AS col_a, 'dx_gout' AS col_b, CASE WHEN var_pop(COALESCE(dx_migraine,0)) > 0 AND var_pop(COALESCE(dx_gout,0)) > 0 THEN corr(COALESCE(dx_migraine,0), COALESCE(dx_gout,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'dx_sleep_apnea' AS col_a, 'dx_gout' AS col_b, CASE WHEN var_pop(COALESCE(dx_sleep_apnea,0)) > 0 AND var_pop(COALESCE(dx_gout,0)) > 0 THEN corr(COALESCE(dx_sleep_apnea,0), COALESCE(dx_gout,0)) END AS r FROM patient_rows)
