-- diagnosis_cooccurrence_matrix
SELECT 'Hypertension' AS label_a, 'Hypertension' AS label_b, 1.0::DOUBLE AS r
UNION ALL
SELECT 'Hypertension' AS label_a, 'Type2 Diabetes' AS label_b, CASE WHEN var_pop(COALESCE(dx_hypertension,0)) > 0 AND var_pop(COALESCE(dx_type2_diabetes,0)) > 0 THEN corr(COALESCE(dx_hypertension,0), COALESCE(dx_type2_diabetes,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Hypertension' AS label_a, 'Obesity' AS label_b, CASE WHEN var_pop(COALESCE(dx_hypertension,0)) > 0 AND var_pop(COALESCE(dx_obesity,0)) > 0 THEN corr(COALESCE(dx_hypertension,0), COALESCE(dx_obesity,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Hypertension' AS label_a, 'Heart Failure' AS label_b, CASE WHEN var_pop(COALESCE(dx_hypertension,0)) > 0 AND var_pop(COALESCE(dx_heart_failure,0)) > 0 THEN corr(COALESCE(dx_hypertension,0), COALESCE(dx_heart_failure,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Hypertension' AS label_a, 'Hyperlipidemia' AS label_b, CASE WHEN var_pop(COALESCE(dx_hypertension,0)) > 0 AND var_pop(COALESCE(dx_hyperlipidemia,0)) > 0 THEN corr(COALESCE(dx_hypertension,0), COALESCE(dx_hyperlipidemia,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Hypertension' AS label_a, 'Atrial Fibrillation' AS label_b, CASE WHEN var_pop(COALESCE(dx_hypertension,0)) > 0 AND var_pop(COALESCE(dx_atrial_fibrillation,0)) > 0 THEN corr(COALESCE(dx_hypertension,0), COALESCE(dx_atrial_fibrillation,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Hypertension' AS label_a, 'Ckd Stage3' AS label_b, CASE WHEN var_pop(COALESCE(dx_hypertension,0)) > 0 AND var_pop(COALESCE(dx_ckd_stage3,0)) > 0 THEN corr(COALESCE(dx_hypertension,0), COALESCE(dx_ckd_stage3,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Hypertension' AS label_a, 'Covid19 Long' AS label_b, CASE WHEN var_pop(COALESCE(dx_hypertension,0)) > 0 AND var_pop(COALESCE(dx_covid19_long,0)) > 0 THEN corr(COALESCE(dx_hypertension,0), COALESCE(dx_covid19_long,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Hypertension' AS label_a, 'Hypothyroidism' AS label_b, CASE WHEN var_pop(COALESCE(dx_hypertension,0)) > 0 AND var_pop(COALESCE(dx_hypothyroidism,0)) > 0 THEN corr(COALESCE(dx_hypertension,0), COALESCE(dx_hypothyroidism,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Hypertension' AS label_a, 'Migraine' AS label_b, CASE WHEN var_pop(COALESCE(dx_hypertension,0)) > 0 AND var_pop(COALESCE(dx_migraine,0)) > 0 THEN corr(COALESCE(dx_hypertension,0), COALESCE(dx_migraine,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Hypertension' AS label_a, 'Sleep Apnea' AS label_b, CASE WHEN var_pop(COALESCE(dx_hypertension,0)) > 0 AND var_pop(COALESCE(dx_sleep_apnea,0)) > 0 THEN corr(COALESCE(dx_hypertension,0), COALESCE(dx_sleep_apnea,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Hypertension' AS label_a, 'Gout' AS label_b, CASE WHEN var_pop(COALESCE(dx_hypertension,0)) > 0 AND var_pop(COALESCE(dx_gout,0)) > 0 THEN corr(COALESCE(dx_hypertension,0), COALESCE(dx_gout,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Type2 Diabetes' AS label_a, 'Hypertension' AS label_b, CASE WHEN var_pop(COALESCE(dx_type2_diabetes,0)) > 0 AND var_pop(COALESCE(dx_hypertension,0)) > 0 THEN corr(COALESCE(dx_type2_diabetes,0), COALESCE(dx_hypertension,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Type2 Diabetes' AS label_a, 'Type2 Diabetes' AS label_b, 1.0::DOUBLE AS r
UNION ALL
SELECT 'Type2 Diabetes' AS label_a, 'Obesity' AS label_b, CASE WHEN var_pop(COALESCE(dx_type2_diabetes,0)) > 0 AND var_pop(COALESCE(dx_obesity,0)) > 0 THEN corr(COALESCE(dx_type2_diabetes,0), COALESCE(dx_obesity,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Type2 Diabetes' AS label_a, 'Heart Failure' AS label_b, CASE WHEN var_pop(COALESCE(dx_type2_diabetes,0)) > 0 AND var_pop(COALESCE(dx_heart_failure,0)) > 0 THEN corr(COALESCE(dx_type2_diabetes,0), COALESCE(dx_heart_failure,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Type2 Diabetes' AS label_a, 'Hyperlipidemia' AS label_b, CASE WHEN var_pop(COALESCE(dx_type2_diabetes,0)) > 0 AND var_pop(COALESCE(dx_hyperlipidemia,0)) > 0 THEN corr(COALESCE(dx_type2_diabetes,0), COALESCE(dx_hyperlipidemia,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Type2 Diabetes' AS label_a, 'Atrial Fibrillation' AS label_b, CASE WHEN var_pop(COALESCE(dx_type2_diabetes,0)) > 0 AND var_pop(COALESCE(dx_atrial_fibrillation,0)) > 0 THEN corr(COALESCE(dx_type2_diabetes,0), COALESCE(dx_atrial_fibrillation,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Type2 Diabetes' AS label_a, 'Ckd Stage3' AS label_b, CASE WHEN var_pop(COALESCE(dx_type2_diabetes,0)) > 0 AND var_pop(COALESCE(dx_ckd_stage3,0)) > 0 THEN corr(COALESCE(dx_type2_diabetes,0), COALESCE(dx_ckd_stage3,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Type2 Diabetes' AS label_a, 'Covid19 Long' AS label_b, CASE WHEN var_pop(COALESCE(dx_type2_diabetes,0)) > 0 AND var_pop(COALESCE(dx_covid19_long,0)) > 0 THEN corr(COALESCE(dx_type2_diabetes,0), COALESCE(dx_covid19_long,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Type2 Diabetes' AS label_a, 'Hypothyroidism' AS label_b, CASE WHEN var_pop(COALESCE(dx_type2_diabetes,0)) > 0 AND var_pop(COALESCE(dx_hypothyroidism,0)) > 0 THEN corr(COALESCE(dx_type2_diabetes,0), COALESCE(dx_hypothyroidism,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Type2 Diabetes' AS label_a, 'Migraine' AS label_b, CASE WHEN var_pop(COALESCE(dx_type2_diabetes,0)) > 0 AND var_pop(COALESCE(dx_migraine,0)) > 0 THEN corr(COALESCE(dx_type2_diabetes,0), COALESCE(dx_migraine,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Type2 Diabetes' AS label_a, 'Sleep Apnea' AS label_b, CASE WHEN var_pop(COALESCE(dx_type2_diabetes,0)) > 0 AND var_pop(COALESCE(dx_sleep_apnea,0)) > 0 THEN corr(COALESCE(dx_type2_diabetes,0), COALESCE(dx_sleep_apnea,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Type2 Diabetes' AS label_a, 'Gout' AS label_b, CASE WHEN var_pop(COALESCE(dx_type2_diabetes,0)) > 0 AND var_pop(COALESCE(dx_gout,0)) > 0 THEN corr(COALESCE(dx_type2_diabetes,0), COALESCE(dx_gout,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Obesity' AS label_a, 'Hypertension' AS label_b, CASE WHEN var_pop(COALESCE(dx_obesity,0)) > 0 AND var_pop(COALESCE(dx_hypertension,0)) > 0 THEN corr(COALESCE(dx_obesity,0), COALESCE(dx_hypertension,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Obesity' AS label_a, 'Type2 Diabetes' AS label_b, CASE WHEN var_pop(COALESCE(dx_obesity,0)) > 0 AND var_pop(COALESCE(dx_type2_diabetes,0)) > 0 THEN corr(COALESCE(dx_obesity,0), COALESCE(dx_type2_diabetes,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Obesity' AS label_a, 'Obesity' AS label_b, 1.0::DOUBLE AS r
UNION ALL
SELECT 'Obesity' AS label_a, 'Heart Failure' AS label_b, CASE WHEN var_pop(COALESCE(dx_obesity,0)) > 0 AND var_pop(COALESCE(dx_heart_failure,0)) > 0 THEN corr(COALESCE(dx_obesity,0), COALESCE(dx_heart_failure,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Obesity' AS label_a, 'Hyperlipidemia' AS label_b, CASE WHEN var_pop(COALESCE(dx_obesity,0)) > 0 AND var_pop(COALESCE(dx_hyperlipidemia,0)) > 0 THEN corr(COALESCE(dx_obesity,0), COALESCE(dx_hyperlipidemia,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Obesity' AS label_a, 'Atrial Fibrillation' AS label_b, CASE WHEN var_pop(COALESCE(dx_obesity,0)) > 0 AND var_pop(COALESCE(dx_atrial_fibrillation,0)) > 0 THEN corr(COALESCE(dx_obesity,0), COALESCE(dx_atrial_fibrillation,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Obesity' AS label_a, 'Ckd Stage3' AS label_b, CASE WHEN var_pop(COALESCE(dx_obesity,0)) > 0 AND var_pop(COALESCE(dx_ckd_stage3,0)) > 0 THEN corr(COALESCE(dx_obesity,0), COALESCE(dx_ckd_stage3,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Obesity' AS label_a, 'Covid19 Long' AS label_b, CASE WHEN var_pop(COALESCE(dx_obesity,0)) > 0 AND var_pop(COALESCE(dx_covid19_long,0)) > 0 THEN corr(COALESCE(dx_obesity,0), COALESCE(dx_covid19_long,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Obesity' AS label_a, 'Hypothyroidism' AS label_b, CASE WHEN var_pop(COALESCE(dx_obesity,0)) > 0 AND var_pop(COALESCE(dx_hypothyroidism,0)) > 0 THEN corr(COALESCE(dx_obesity,0), COALESCE(dx_hypothyroidism,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Obesity' AS label_a, 'Migraine' AS label_b, CASE WHEN var_pop(COALESCE(dx_obesity,0)) > 0 AND var_pop(COALESCE(dx_migraine,0)) > 0 THEN corr(COALESCE(dx_obesity,0), COALESCE(dx_migraine,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Obesity' AS label_a, 'Sleep Apnea' AS label_b, CASE WHEN var_pop(COALESCE(dx_obesity,0)) > 0 AND var_pop(COALESCE(dx_sleep_apnea,0)) > 0 THEN corr(COALESCE(dx_obesity,0), COALESCE(dx_sleep_apnea,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Obesity' AS label_a, 'Gout' AS label_b, CASE WHEN var_pop(COALESCE(dx_obesity,0)) > 0 AND var_pop(COALESCE(dx_gout,0)) > 0 THEN corr(COALESCE(dx_obesity,0), COALESCE(dx_gout,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Heart Failure' AS label_a, 'Hypertension' AS label_b, CASE WHEN var_pop(COALESCE(dx_heart_failure,0)) > 0 AND var_pop(COALESCE(dx_hypertension,0)) > 0 THEN corr(COALESCE(dx_heart_failure,0), COALESCE(dx_hypertension,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Heart Failure' AS label_a, 'Type2 Diabetes' AS label_b, CASE WHEN var_pop(COALESCE(dx_heart_failure,0)) > 0 AND var_pop(COALESCE(dx_type2_diabetes,0)) > 0 THEN corr(COALESCE(dx_heart_failure,0), COALESCE(dx_type2_diabetes,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Heart Failure' AS label_a, 'Obesity' AS label_b, CASE WHEN var_pop(COALESCE(dx_heart_failure,0)) > 0 AND var_pop(COALESCE(dx_obesity,0)) > 0 THEN corr(COALESCE(dx_heart_failure,0), COALESCE(dx_obesity,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Heart Failure' AS label_a, 'Heart Failure' AS label_b, 1.0::DOUBLE AS r
UNION ALL
SELECT 'Heart Failure' AS label_a, 'Hyperlipidemia' AS label_b, CASE WHEN var_pop(COALESCE(dx_heart_failure,0)) > 0 AND var_pop(COALESCE(dx_hyperlipidemia,0)) > 0 THEN corr(COALESCE(dx_heart_failure,0), COALESCE(dx_hyperlipidemia,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Heart Failure' AS label_a, 'Atrial Fibrillation' AS label_b, CASE WHEN var_pop(COALESCE(dx_heart_failure,0)) > 0 AND var_pop(COALESCE(dx_atrial_fibrillation,0)) > 0 THEN corr(COALESCE(dx_heart_failure,0), COALESCE(dx_atrial_fibrillation,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Heart Failure' AS label_a, 'Ckd Stage3' AS label_b, CASE WHEN var_pop(COALESCE(dx_heart_failure,0)) > 0 AND var_pop(COALESCE(dx_ckd_stage3,0)) > 0 THEN corr(COALESCE(dx_heart_failure,0), COALESCE(dx_ckd_stage3,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Heart Failure' AS label_a, 'Covid19 Long' AS label_b, CASE WHEN var_pop(COALESCE(dx_heart_failure,0)) > 0 AND var_pop(COALESCE(dx_covid19_long,0)) > 0 THEN corr(COALESCE(dx_heart_failure,0), COALESCE(dx_covid19_long,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Heart Failure' AS label_a, 'Hypothyroidism' AS label_b, CASE WHEN var_pop(COALESCE(dx_heart_failure,0)) > 0 AND var_pop(COALESCE(dx_hypothyroidism,0)) > 0 THEN corr(COALESCE(dx_heart_failure,0), COALESCE(dx_hypothyroidism,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Heart Failure' AS label_a, 'Migraine' AS label_b, CASE WHEN var_pop(COALESCE(dx_heart_failure,0)) > 0 AND var_pop(COALESCE(dx_migraine,0)) > 0 THEN corr(COALESCE(dx_heart_failure,0), COALESCE(dx_migraine,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Heart Failure' AS label_a, 'Sleep Apnea' AS label_b, CASE WHEN var_pop(COALESCE(dx_heart_failure,0)) > 0 AND var_pop(COALESCE(dx_sleep_apnea,0)) > 0 THEN corr(COALESCE(dx_heart_failure,0), COALESCE(dx_sleep_apnea,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Heart Failure' AS label_a, 'Gout' AS label_b, CASE WHEN var_pop(COALESCE(dx_heart_failure,0)) > 0 AND var_pop(COALESCE(dx_gout,0)) > 0 THEN corr(COALESCE(dx_heart_failure,0), COALESCE(dx_gout,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Hyperlipidemia' AS label_a, 'Hypertension' AS label_b, CASE WHEN var_pop(COALESCE(dx_hyperlipidemia,0)) > 0 AND var_pop(COALESCE(dx_hypertension,0)) > 0 THEN corr(COALESCE(dx_hyperlipidemia,0), COALESCE(dx_hypertension,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Hyperlipidemia' AS label_a, 'Type2 Diabetes' AS label_b, CASE WHEN var_pop(COALESCE(dx_hyperlipidemia,0)) > 0 AND var_pop(COALESCE(dx_type2_diabetes,0)) > 0 THEN corr(COALESCE(dx_hyperlipidemia,0), COALESCE(dx_type2_diabetes,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Hyperlipidemia' AS label_a, 'Obesity' AS label_b, CASE WHEN var_pop(COALESCE(dx_hyperlipidemia,0)) > 0 AND var_pop(COALESCE(dx_obesity,0)) > 0 THEN corr(COALESCE(dx_hyperlipidemia,0), COALESCE(dx_obesity,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Hyperlipidemia' AS label_a, 'Heart Failure' AS label_b, CASE WHEN var_pop(COALESCE(dx_hyperlipidemia,0)) > 0 AND var_pop(COALESCE(dx_heart_failure,0)) > 0 THEN corr(COALESCE(dx_hyperlipidemia,0), COALESCE(dx_heart_failure,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Hyperlipidemia' AS label_a, 'Hyperlipidemia' AS label_b, 1.0::DOUBLE AS r
UNION ALL
SELECT 'Hyperlipidemia' AS label_a, 'Atrial Fibrillation' AS label_b, CASE WHEN var_pop(COALESCE(dx_hyperlipidemia,0)) > 0 AND var_pop(COALESCE(dx_atrial_fibrillation,0)) > 0 THEN corr(COALESCE(dx_hyperlipidemia,0), COALESCE(dx_atrial_fibrillation,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Hyperlipidemia' AS label_a, 'Ckd Stage3' AS label_b, CASE WHEN var_pop(COALESCE(dx_hyperlipidemia,0)) > 0 AND var_pop(COALESCE(dx_ckd_stage3,0)) > 0 THEN corr(COALESCE(dx_hyperlipidemia,0), COALESCE(dx_ckd_stage3,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Hyperlipidemia' AS label_a, 'Covid19 Long' AS label_b, CASE WHEN var_pop(COALESCE(dx_hyperlipidemia,0)) > 0 AND var_pop(COALESCE(dx_covid19_long,0)) > 0 THEN corr(COALESCE(dx_hyperlipidemia,0), COALESCE(dx_covid19_long,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Hyperlipidemia' AS label_a, 'Hypothyroidism' AS label_b, CASE WHEN var_pop(COALESCE(dx_hyperlipidemia,0)) > 0 AND var_pop(COALESCE(dx_hypothyroidism,0)) > 0 THEN corr(COALESCE(dx_hyperlipidemia,0), COALESCE(dx_hypothyroidism,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Hyperlipidemia' AS label_a, 'Migraine' AS label_b, CASE WHEN var_pop(COALESCE(dx_hyperlipidemia,0)) > 0 AND var_pop(COALESCE(dx_migraine,0)) > 0 THEN corr(COALESCE(dx_hyperlipidemia,0), COALESCE(dx_migraine,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Hyperlipidemia' AS label_a, 'Sleep Apnea' AS label_b, CASE WHEN var_pop(COALESCE(dx_hyperlipidemia,0)) > 0 AND var_pop(COALESCE(dx_sleep_apnea,0)) > 0 THEN corr(COALESCE(dx_hyperlipidemia,0), COALESCE(dx_sleep_apnea,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Hyperlipidemia' AS label_a, 'Gout' AS label_b, CASE WHEN var_pop(COALESCE(dx_hyperlipidemia,0)) > 0 AND var_pop(COALESCE(dx_gout,0)) > 0 THEN corr(COALESCE(dx_hyperlipidemia,0), COALESCE(dx_gout,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Atrial Fibrillation' AS label_a, 'Hypertension' AS label_b, CASE WHEN var_pop(COALESCE(dx_atrial_fibrillation,0)) > 0 AND var_pop(COALESCE(dx_hypertension,0)) > 0 THEN corr(COALESCE(dx_atrial_fibrillation,0), COALESCE(dx_hypertension,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Atrial Fibrillation' AS label_a, 'Type2 Diabetes' AS label_b, CASE WHEN var_pop(COALESCE(dx_atrial_fibrillation,0)) > 0 AND var_pop(COALESCE(dx_type2_diabetes,0)) > 0 THEN corr(COALESCE(dx_atrial_fibrillation,0), COALESCE(dx_type2_diabetes,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Atrial Fibrillation' AS label_a, 'Obesity' AS label_b, CASE WHEN var_pop(COALESCE(dx_atrial_fibrillation,0)) > 0 AND var_pop(COALESCE(dx_obesity,0)) > 0 THEN corr(COALESCE(dx_atrial_fibrillation,0), COALESCE(dx_obesity,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Atrial Fibrillation' AS label_a, 'Heart Failure' AS label_b, CASE WHEN var_pop(COALESCE(dx_atrial_fibrillation,0)) > 0 AND var_pop(COALESCE(dx_heart_failure,0)) > 0 THEN corr(COALESCE(dx_atrial_fibrillation,0), COALESCE(dx_heart_failure,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Atrial Fibrillation' AS label_a, 'Hyperlipidemia' AS label_b, CASE WHEN var_pop(COALESCE(dx_atrial_fibrillation,0)) > 0 AND var_pop(COALESCE(dx_hyperlipidemia,0)) > 0 THEN corr(COALESCE(dx_atrial_fibrillation,0), COALESCE(dx_hyperlipidemia,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Atrial Fibrillation' AS label_a, 'Atrial Fibrillation' AS label_b, 1.0::DOUBLE AS r
UNION ALL
SELECT 'Atrial Fibrillation' AS label_a, 'Ckd Stage3' AS label_b, CASE WHEN var_pop(COALESCE(dx_atrial_fibrillation,0)) > 0 AND var_pop(COALESCE(dx_ckd_stage3,0)) > 0 THEN corr(COALESCE(dx_atrial_fibrillation,0), COALESCE(dx_ckd_stage3,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Atrial Fibrillation' AS label_a, 'Covid19 Long' AS label_b, CASE WHEN var_pop(COALESCE(dx_atrial_fibrillation,0)) > 0 AND var_pop(COALESCE(dx_covid19_long,0)) > 0 THEN corr(COALESCE(dx_atrial_fibrillation,0), COALESCE(dx_covid19_long,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Atrial Fibrillation' AS label_a, 'Hypothyroidism' AS label_b, CASE WHEN var_pop(COALESCE(dx_atrial_fibrillation,0)) > 0 AND var_pop(COALESCE(dx_hypothyroidism,0)) > 0 THEN corr(COALESCE(dx_atrial_fibrillation,0), COALESCE(dx_hypothyroidism,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Atrial Fibrillation' AS label_a, 'Migraine' AS label_b, CASE WHEN var_pop(COALESCE(dx_atrial_fibrillation,0)) > 0 AND var_pop(COALESCE(dx_migraine,0)) > 0 THEN corr(COALESCE(dx_atrial_fibrillation,0), COALESCE(dx_migraine,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Atrial Fibrillation' AS label_a, 'Sleep Apnea' AS label_b, CASE WHEN var_pop(COALESCE(dx_atrial_fibrillation,0)) > 0 AND var_pop(COALESCE(dx_sleep_apnea,0)) > 0 THEN corr(COALESCE(dx_atrial_fibrillation,0), COALESCE(dx_sleep_apnea,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Atrial Fibrillation' AS label_a, 'Gout' AS label_b, CASE WHEN var_pop(COALESCE(dx_atrial_fibrillation,0)) > 0 AND var_pop(COALESCE(dx_gout,0)) > 0 THEN corr(COALESCE(dx_atrial_fibrillation,0), COALESCE(dx_gout,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Ckd Stage3' AS label_a, 'Hypertension' AS label_b, CASE WHEN var_pop(COALESCE(dx_ckd_stage3,0)) > 0 AND var_pop(COALESCE(dx_hypertension,0)) > 0 THEN corr(COALESCE(dx_ckd_stage3,0), COALESCE(dx_hypertension,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Ckd Stage3' AS label_a, 'Type2 Diabetes' AS label_b, CASE WHEN var_pop(COALESCE(dx_ckd_stage3,0)) > 0 AND var_pop(COALESCE(dx_type2_diabetes,0)) > 0 THEN corr(COALESCE(dx_ckd_stage3,0), COALESCE(dx_type2_diabetes,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Ckd Stage3' AS label_a, 'Obesity' AS label_b, CASE WHEN var_pop(COALESCE(dx_ckd_stage3,0)) > 0 AND var_pop(COALESCE(dx_obesity,0)) > 0 THEN corr(COALESCE(dx_ckd_stage3,0), COALESCE(dx_obesity,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Ckd Stage3' AS label_a, 'Heart Failure' AS label_b, CASE WHEN var_pop(COALESCE(dx_ckd_stage3,0)) > 0 AND var_pop(COALESCE(dx_heart_failure,0)) > 0 THEN corr(COALESCE(dx_ckd_stage3,0), COALESCE(dx_heart_failure,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Ckd Stage3' AS label_a, 'Hyperlipidemia' AS label_b, CASE WHEN var_pop(COALESCE(dx_ckd_stage3,0)) > 0 AND var_pop(COALESCE(dx_hyperlipidemia,0)) > 0 THEN corr(COALESCE(dx_ckd_stage3,0), COALESCE(dx_hyperlipidemia,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Ckd Stage3' AS label_a, 'Atrial Fibrillation' AS label_b, CASE WHEN var_pop(COALESCE(dx_ckd_stage3,0)) > 0 AND var_pop(COALESCE(dx_atrial_fibrillation,0)) > 0 THEN corr(COALESCE(dx_ckd_stage3,0), COALESCE(dx_atrial_fibrillation,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Ckd Stage3' AS label_a, 'Ckd Stage3' AS label_b, 1.0::DOUBLE AS r
UNION ALL
SELECT 'Ckd Stage3' AS label_a, 'Covid19 Long' AS label_b, CASE WHEN var_pop(COALESCE(dx_ckd_stage3,0)) > 0 AND var_pop(COALESCE(dx_covid19_long,0)) > 0 THEN corr(COALESCE(dx_ckd_stage3,0), COALESCE(dx_covid19_long,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Ckd Stage3' AS label_a, 'Hypothyroidism' AS label_b, CASE WHEN var_pop(COALESCE(dx_ckd_stage3,0)) > 0 AND var_pop(COALESCE(dx_hypothyroidism,0)) > 0 THEN corr(COALESCE(dx_ckd_stage3,0), COALESCE(dx_hypothyroidism,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Ckd Stage3' AS label_a, 'Migraine' AS label_b, CASE WHEN var_pop(COALESCE(dx_ckd_stage3,0)) > 0 AND var_pop(COALESCE(dx_migraine,0)) > 0 THEN corr(COALESCE(dx_ckd_stage3,0), COALESCE(dx_migraine,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Ckd Stage3' AS label_a, 'Sleep Apnea' AS label_b, CASE WHEN var_pop(COALESCE(dx_ckd_stage3,0)) > 0 AND var_pop(COALESCE(dx_sleep_apnea,0)) > 0 THEN corr(COALESCE(dx_ckd_stage3,0), COALESCE(dx_sleep_apnea,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Ckd Stage3' AS label_a, 'Gout' AS label_b, CASE WHEN var_pop(COALESCE(dx_ckd_stage3,0)) > 0 AND var_pop(COALESCE(dx_gout,0)) > 0 THEN corr(COALESCE(dx_ckd_stage3,0), COALESCE(dx_gout,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Covid19 Long' AS label_a, 'Hypertension' AS label_b, CASE WHEN var_pop(COALESCE(dx_covid19_long,0)) > 0 AND var_pop(COALESCE(dx_hypertension,0)) > 0 THEN corr(COALESCE(dx_covid19_long,0), COALESCE(dx_hypertension,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Covid19 Long' AS label_a, 'Type2 Diabetes' AS label_b, CASE WHEN var_pop(COALESCE(dx_covid19_long,0)) > 0 AND var_pop(COALESCE(dx_type2_diabetes,0)) > 0 THEN corr(COALESCE(dx_covid19_long,0), COALESCE(dx_type2_diabetes,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Covid19 Long' AS label_a, 'Obesity' AS label_b, CASE WHEN var_pop(COALESCE(dx_covid19_long,0)) > 0 AND var_pop(COALESCE(dx_obesity,0)) > 0 THEN corr(COALESCE(dx_covid19_long,0), COALESCE(dx_obesity,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Covid19 Long' AS label_a, 'Heart Failure' AS label_b, CASE WHEN var_pop(COALESCE(dx_covid19_long,0)) > 0 AND var_pop(COALESCE(dx_heart_failure,0)) > 0 THEN corr(COALESCE(dx_covid19_long,0), COALESCE(dx_heart_failure,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Covid19 Long' AS label_a, 'Hyperlipidemia' AS label_b, CASE WHEN var_pop(COALESCE(dx_covid19_long,0)) > 0 AND var_pop(COALESCE(dx_hyperlipidemia,0)) > 0 THEN corr(COALESCE(dx_covid19_long,0), COALESCE(dx_hyperlipidemia,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Covid19 Long' AS label_a, 'Atrial Fibrillation' AS label_b, CASE WHEN var_pop(COALESCE(dx_covid19_long,0)) > 0 AND var_pop(COALESCE(dx_atrial_fibrillation,0)) > 0 THEN corr(COALESCE(dx_covid19_long,0), COALESCE(dx_atrial_fibrillation,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Covid19 Long' AS label_a, 'Ckd Stage3' AS label_b, CASE WHEN var_pop(COALESCE(dx_covid19_long,0)) > 0 AND var_pop(COALESCE(dx_ckd_stage3,0)) > 0 THEN corr(COALESCE(dx_covid19_long,0), COALESCE(dx_ckd_stage3,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Covid19 Long' AS label_a, 'Covid19 Long' AS label_b, 1.0::DOUBLE AS r
UNION ALL
SELECT 'Covid19 Long' AS label_a, 'Hypothyroidism' AS label_b, CASE WHEN var_pop(COALESCE(dx_covid19_long,0)) > 0 AND var_pop(COALESCE(dx_hypothyroidism,0)) > 0 THEN corr(COALESCE(dx_covid19_long,0), COALESCE(dx_hypothyroidism,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Covid19 Long' AS label_a, 'Migraine' AS label_b, CASE WHEN var_pop(COALESCE(dx_covid19_long,0)) > 0 AND var_pop(COALESCE(dx_migraine,0)) > 0 THEN corr(COALESCE(dx_covid19_long,0), COALESCE(dx_migraine,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Covid19 Long' AS label_a, 'Sleep Apnea' AS label_b, CASE WHEN var_pop(COALESCE(dx_covid19_long,0)) > 0 AND var_pop(COALESCE(dx_sleep_apnea,0)) > 0 THEN corr(COALESCE(dx_covid19_long,0), COALESCE(dx_sleep_apnea,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Covid19 Long' AS label_a, 'Gout' AS label_b, CASE WHEN var_pop(COALESCE(dx_covid19_long,0)) > 0 AND var_pop(COALESCE(dx_gout,0)) > 0 THEN corr(COALESCE(dx_covid19_long,0), COALESCE(dx_gout,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Hypothyroidism' AS label_a, 'Hypertension' AS label_b, CASE WHEN var_pop(COALESCE(dx_hypothyroidism,0)) > 0 AND var_pop(COALESCE(dx_hypertension,0)) > 0 THEN corr(COALESCE(dx_hypothyroidism,0), COALESCE(dx_hypertension,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Hypothyroidism' AS label_a, 'Type2 Diabetes' AS label_b, CASE WHEN var_pop(COALESCE(dx_hypothyroidism,0)) > 0 AND var_pop(COALESCE(dx_type2_diabetes,0)) > 0 THEN corr(COALESCE(dx_hypothyroidism,0), COALESCE(dx_type2_diabetes,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Hypothyroidism' AS label_a, 'Obesity' AS label_b, CASE WHEN var_pop(COALESCE(dx_hypothyroidism,0)) > 0 AND var_pop(COALESCE(dx_obesity,0)) > 0 THEN corr(COALESCE(dx_hypothyroidism,0), COALESCE(dx_obesity,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Hypothyroidism' AS label_a, 'Heart Failure' AS label_b, CASE WHEN var_pop(COALESCE(dx_hypothyroidism,0)) > 0 AND var_pop(COALESCE(dx_heart_failure,0)) > 0 THEN corr(COALESCE(dx_hypothyroidism,0), COALESCE(dx_heart_failure,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Hypothyroidism' AS label_a, 'Hyperlipidemia' AS label_b, CASE WHEN var_pop(COALESCE(dx_hypothyroidism,0)) > 0 AND var_pop(COALESCE(dx_hyperlipidemia,0)) > 0 THEN corr(COALESCE(dx_hypothyroidism,0), COALESCE(dx_hyperlipidemia,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Hypothyroidism' AS label_a, 'Atrial Fibrillation' AS label_b, CASE WHEN var_pop(COALESCE(dx_hypothyroidism,0)) > 0 AND var_pop(COALESCE(dx_atrial_fibrillation,0)) > 0 THEN corr(COALESCE(dx_hypothyroidism,0), COALESCE(dx_atrial_fibrillation,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Hypothyroidism' AS label_a, 'Ckd Stage3' AS label_b, CASE WHEN var_pop(COALESCE(dx_hypothyroidism,0)) > 0 AND var_pop(COALESCE(dx_ckd_stage3,0)) > 0 THEN corr(COALESCE(dx_hypothyroidism,0), COALESCE(dx_ckd_stage3,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Hypothyroidism' AS label_a, 'Covid19 Long' AS label_b, CASE WHEN var_pop(COALESCE(dx_hypothyroidism,0)) > 0 AND var_pop(COALESCE(dx_covid19_long,0)) > 0 THEN corr(COALESCE(dx_hypothyroidism,0), COALESCE(dx_covid19_long,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Hypothyroidism' AS label_a, 'Hypothyroidism' AS label_b, 1.0::DOUBLE AS r
UNION ALL
SELECT 'Hypothyroidism' AS label_a, 'Migraine' AS label_b, CASE WHEN var_pop(COALESCE(dx_hypothyroidism,0)) > 0 AND var_pop(COALESCE(dx_migraine,0)) > 0 THEN corr(COALESCE(dx_hypothyroidism,0), COALESCE(dx_migraine,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Hypothyroidism' AS label_a, 'Sleep Apnea' AS label_b, CASE WHEN var_pop(COALESCE(dx_hypothyroidism,0)) > 0 AND var_pop(COALESCE(dx_sleep_apnea,0)) > 0 THEN corr(COALESCE(dx_hypothyroidism,0), COALESCE(dx_sleep_apnea,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Hypothyroidism' AS label_a, 'Gout' AS label_b, CASE WHEN var_pop(COALESCE(dx_hypothyroidism,0)) > 0 AND var_pop(COALESCE(dx_gout,0)) > 0 THEN corr(COALESCE(dx_hypothyroidism,0), COALESCE(dx_gout,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Migraine' AS label_a, 'Hypertension' AS label_b, CASE WHEN var_pop(COALESCE(dx_migraine,0)) > 0 AND var_pop(COALESCE(dx_hypertension,0)) > 0 THEN corr(COALESCE(dx_migraine,0), COALESCE(dx_hypertension,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Migraine' AS label_a, 'Type2 Diabetes' AS label_b, CASE WHEN var_pop(COALESCE(dx_migraine,0)) > 0 AND var_pop(COALESCE(dx_type2_diabetes,0)) > 0 THEN corr(COALESCE(dx_migraine,0), COALESCE(dx_type2_diabetes,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Migraine' AS label_a, 'Obesity' AS label_b, CASE WHEN var_pop(COALESCE(dx_migraine,0)) > 0 AND var_pop(COALESCE(dx_obesity,0)) > 0 THEN corr(COALESCE(dx_migraine,0), COALESCE(dx_obesity,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Migraine' AS label_a, 'Heart Failure' AS label_b, CASE WHEN var_pop(COALESCE(dx_migraine,0)) > 0 AND var_pop(COALESCE(dx_heart_failure,0)) > 0 THEN corr(COALESCE(dx_migraine,0), COALESCE(dx_heart_failure,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Migraine' AS label_a, 'Hyperlipidemia' AS label_b, CASE WHEN var_pop(COALESCE(dx_migraine,0)) > 0 AND var_pop(COALESCE(dx_hyperlipidemia,0)) > 0 THEN corr(COALESCE(dx_migraine,0), COALESCE(dx_hyperlipidemia,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Migraine' AS label_a, 'Atrial Fibrillation' AS label_b, CASE WHEN var_pop(COALESCE(dx_migraine,0)) > 0 AND var_pop(COALESCE(dx_atrial_fibrillation,0)) > 0 THEN corr(COALESCE(dx_migraine,0), COALESCE(dx_atrial_fibrillation,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Migraine' AS label_a, 'Ckd Stage3' AS label_b, CASE WHEN var_pop(COALESCE(dx_migraine,0)) > 0 AND var_pop(COALESCE(dx_ckd_stage3,0)) > 0 THEN corr(COALESCE(dx_migraine,0), COALESCE(dx_ckd_stage3,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Migraine' AS label_a, 'Covid19 Long' AS label_b, CASE WHEN var_pop(COALESCE(dx_migraine,0)) > 0 AND var_pop(COALESCE(dx_covid19_long,0)) > 0 THEN corr(COALESCE(dx_migraine,0), COALESCE(dx_covid19_long,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Migraine' AS label_a, 'Hypothyroidism' AS label_b, CASE WHEN var_pop(COALESCE(dx_migraine,0)) > 0 AND var_pop(COALESCE(dx_hypothyroidism,0)) > 0 THEN corr(COALESCE(dx_migraine,0), COALESCE(dx_hypothyroidism,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Migraine' AS label_a, 'Migraine' AS label_b, 1.0::DOUBLE AS r
UNION ALL
SELECT 'Migraine' AS label_a, 'Sleep Apnea' AS label_b, CASE WHEN var_pop(COALESCE(dx_migraine,0)) > 0 AND var_pop(COALESCE(dx_sleep_apnea,0)) > 0 THEN corr(COALESCE(dx_migraine,0), COALESCE(dx_sleep_apnea,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Migraine' AS label_a, 'Gout' AS label_b, CASE WHEN var_pop(COALESCE(dx_migraine,0)) > 0 AND var_pop(COALESCE(dx_gout,0)) > 0 THEN corr(COALESCE(dx_migraine,0), COALESCE(dx_gout,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Sleep Apnea' AS label_a, 'Hypertension' AS label_b, CASE WHEN var_pop(COALESCE(dx_sleep_apnea,0)) > 0 AND var_pop(COALESCE(dx_hypertension,0)) > 0 THEN corr(COALESCE(dx_sleep_apnea,0), COALESCE(dx_hypertension,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Sleep Apnea' AS label_a, 'Type2 Diabetes' AS label_b, CASE WHEN var_pop(COALESCE(dx_sleep_apnea,0)) > 0 AND var_pop(COALESCE(dx_type2_diabetes,0)) > 0 THEN corr(COALESCE(dx_sleep_apnea,0), COALESCE(dx_type2_diabetes,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Sleep Apnea' AS label_a, 'Obesity' AS label_b, CASE WHEN var_pop(COALESCE(dx_sleep_apnea,0)) > 0 AND var_pop(COALESCE(dx_obesity,0)) > 0 THEN corr(COALESCE(dx_sleep_apnea,0), COALESCE(dx_obesity,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Sleep Apnea' AS label_a, 'Heart Failure' AS label_b, CASE WHEN var_pop(COALESCE(dx_sleep_apnea,0)) > 0 AND var_pop(COALESCE(dx_heart_failure,0)) > 0 THEN corr(COALESCE(dx_sleep_apnea,0), COALESCE(dx_heart_failure,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Sleep Apnea' AS label_a, 'Hyperlipidemia' AS label_b, CASE WHEN var_pop(COALESCE(dx_sleep_apnea,0)) > 0 AND var_pop(COALESCE(dx_hyperlipidemia,0)) > 0 THEN corr(COALESCE(dx_sleep_apnea,0), COALESCE(dx_hyperlipidemia,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Sleep Apnea' AS label_a, 'Atrial Fibrillation' AS label_b, CASE WHEN var_pop(COALESCE(dx_sleep_apnea,0)) > 0 AND var_pop(COALESCE(dx_atrial_fibrillation,0)) > 0 THEN corr(COALESCE(dx_sleep_apnea,0), COALESCE(dx_atrial_fibrillation,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Sleep Apnea' AS label_a, 'Ckd Stage3' AS label_b, CASE WHEN var_pop(COALESCE(dx_sleep_apnea,0)) > 0 AND var_pop(COALESCE(dx_ckd_stage3,0)) > 0 THEN corr(COALESCE(dx_sleep_apnea,0), COALESCE(dx_ckd_stage3,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Sleep Apnea' AS label_a, 'Covid19 Long' AS label_b, CASE WHEN var_pop(COALESCE(dx_sleep_apnea,0)) > 0 AND var_pop(COALESCE(dx_covid19_long,0)) > 0 THEN corr(COALESCE(dx_sleep_apnea,0), COALESCE(dx_covid19_long,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Sleep Apnea' AS label_a, 'Hypothyroidism' AS label_b, CASE WHEN var_pop(COALESCE(dx_sleep_apnea,0)) > 0 AND var_pop(COALESCE(dx_hypothyroidism,0)) > 0 THEN corr(COALESCE(dx_sleep_apnea,0), COALESCE(dx_hypothyroidism,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Sleep Apnea' AS label_a, 'Migraine' AS label_b, CASE WHEN var_pop(COALESCE(dx_sleep_apnea,0)) > 0 AND var_pop(COALESCE(dx_migraine,0)) > 0 THEN corr(COALESCE(dx_sleep_apnea,0), COALESCE(dx_migraine,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Sleep Apnea' AS label_a, 'Sleep Apnea' AS label_b, 1.0::DOUBLE AS r
UNION ALL
SELECT 'Sleep Apnea' AS label_a, 'Gout' AS label_b, CASE WHEN var_pop(COALESCE(dx_sleep_apnea,0)) > 0 AND var_pop(COALESCE(dx_gout,0)) > 0 THEN corr(COALESCE(dx_sleep_apnea,0), COALESCE(dx_gout,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Gout' AS label_a, 'Hypertension' AS label_b, CASE WHEN var_pop(COALESCE(dx_gout,0)) > 0 AND var_pop(COALESCE(dx_hypertension,0)) > 0 THEN corr(COALESCE(dx_gout,0), COALESCE(dx_hypertension,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Gout' AS label_a, 'Type2 Diabetes' AS label_b, CASE WHEN var_pop(COALESCE(dx_gout,0)) > 0 AND var_pop(COALESCE(dx_type2_diabetes,0)) > 0 THEN corr(COALESCE(dx_gout,0), COALESCE(dx_type2_diabetes,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Gout' AS label_a, 'Obesity' AS label_b, CASE WHEN var_pop(COALESCE(dx_gout,0)) > 0 AND var_pop(COALESCE(dx_obesity,0)) > 0 THEN corr(COALESCE(dx_gout,0), COALESCE(dx_obesity,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Gout' AS label_a, 'Heart Failure' AS label_b, CASE WHEN var_pop(COALESCE(dx_gout,0)) > 0 AND var_pop(COALESCE(dx_heart_failure,0)) > 0 THEN corr(COALESCE(dx_gout,0), COALESCE(dx_heart_failure,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Gout' AS label_a, 'Hyperlipidemia' AS label_b, CASE WHEN var_pop(COALESCE(dx_gout,0)) > 0 AND var_pop(COALESCE(dx_hyperlipidemia,0)) > 0 THEN corr(COALESCE(dx_gout,0), COALESCE(dx_hyperlipidemia,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Gout' AS label_a, 'Atrial Fibrillation' AS label_b, CASE WHEN var_pop(COALESCE(dx_gout,0)) > 0 AND var_pop(COALESCE(dx_atrial_fibrillation,0)) > 0 THEN corr(COALESCE(dx_gout,0), COALESCE(dx_atrial_fibrillation,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Gout' AS label_a, 'Ckd Stage3' AS label_b, CASE WHEN var_pop(COALESCE(dx_gout,0)) > 0 AND var_pop(COALESCE(dx_ckd_stage3,0)) > 0 THEN corr(COALESCE(dx_gout,0), COALESCE(dx_ckd_stage3,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Gout' AS label_a, 'Covid19 Long' AS label_b, CASE WHEN var_pop(COALESCE(dx_gout,0)) > 0 AND var_pop(COALESCE(dx_covid19_long,0)) > 0 THEN corr(COALESCE(dx_gout,0), COALESCE(dx_covid19_long,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Gout' AS label_a, 'Hypothyroidism' AS label_b, CASE WHEN var_pop(COALESCE(dx_gout,0)) > 0 AND var_pop(COALESCE(dx_hypothyroidism,0)) > 0 THEN corr(COALESCE(dx_gout,0), COALESCE(dx_hypothyroidism,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Gout' AS label_a, 'Migraine' AS label_b, CASE WHEN var_pop(COALESCE(dx_gout,0)) > 0 AND var_pop(COALESCE(dx_migraine,0)) > 0 THEN corr(COALESCE(dx_gout,0), COALESCE(dx_migraine,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Gout' AS label_a, 'Sleep Apnea' AS label_b, CASE WHEN var_pop(COALESCE(dx_gout,0)) > 0 AND var_pop(COALESCE(dx_sleep_apnea,0)) > 0 THEN corr(COALESCE(dx_gout,0), COALESCE(dx_sleep_apnea,0)) END AS r FROM patient_rows
UNION ALL
SELECT 'Gout' AS label_a, 'Gout' AS label_b, 1.0::DOUBLE AS r
