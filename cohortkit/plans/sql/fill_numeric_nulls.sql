-- fill_numeric_nulls
SELECT COALESCE(patient_id, 0) AS patient_id, CASE WHEN age IS NULL OR isnan(age) THEN 0.0 ELSE age END AS age, sex, COALESCE(dx_hypertension, 0) AS dx_hypertension, COALESCE(dx_type2_diabetes, 0) AS dx_type2_diabetes, COALESCE(dx_obesity, 0) AS dx_obesity, COALESCE(dx_heart_failure, 0) AS dx_heart_failure, COALESCE(dx_hyperlipidemia, 0) AS dx_hyperlipidemia, COALESCE(dx_atrial_fibrillation, 0) AS dx_atrial_fibrillation, COALESCE(dx_ckd_stage3, 0) AS dx_ckd_stage3, COALESCE(dx_covid19_long, 0) AS dx_covid19_long, COALESCE(dx_hypothyroidism, 0) AS dx_hypothyroidism, COALESCE(dx_migraine, 0) AS dx_migraine, COALESCE(dx_sleep_apnea, 0) AS dx_sleep_apnea, COALESCE(dx_gout, 0) AS dx_gout, source_file, COALESCE(line_no, 0) AS line_no, recorded_at, received_at FROM patient_rows
