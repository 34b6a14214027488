-- table_shape
SELECT COUNT(*) AS n_rows, 19 AS n_cols, 'patient_id,age,sex,dx_hypertension,dx_type2_diabetes,dx_obesity,dx_heart_failure,dx_hyperlipidemia,dx_atrial_fibrillation,dx_ckd_stage3,dx_covid19_long,dx_hypothyroidism,dx_migraine,dx_sleep_apnea,dx_gout,source_file,line_no,recorded_at,received_at' AS column_names FROM patient_rows
