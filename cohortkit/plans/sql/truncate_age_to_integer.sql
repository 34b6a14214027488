-- truncate_age_to_integer
SELECT patient_id, CASE WHEN NOT isnan(age) THEN CAST(TRUNC(age) AS INTEGER) END AS age, sex, dx_hypertension, dx_type2_diabetes, dx_obesity, dx_heart_failure, dx_hyperlipidemia, dx_atrial_fibrillation, dx_ckd_stage3, dx_covid19_long, dx_hypothyroidism, dx_migraine, dx_sleep_apnea, dx_gout, source_file, line_no, recorded_at, received_at FROM patient_rows
