-- diagnosis_flag_totals
SELECT CAST(SUM(dx_hypertension) AS BIGINT) AS dx_hypertension, CAST(SUM(dx_type2_diabetes) AS BIGINT) AS dx_type2_diabetes, CAST(SUM(dx_obesity) AS BIGINT) AS dx_obesity, CAST(SUM(dx_heart_failure) AS BIGINT) AS dx_heart_failure, CAST(SUM(dx_hyperlipidemia) AS BIGINT) AS dx_hyperlipidemia, CAST(SUM(dx_atrial_fibrillation) AS BIGINT) AS dx_atrial_fibrillation, CAST(SUM(dx_ckd_stage3) AS BIGINT) AS dx_ckd_stage3, CAST(SUM(dx_covid19_long) AS BIGINT) AS dx_covid19_long, CAST(SUM(dx_hypothyroidism) AS BIGINT) AS dx_hypothyroidism, CAST(SUM(dx_migraine) AS BIGINT) AS dx_migraine, CAST(SUM(dx_sleep_apnea) AS BIGINT) AS dx_sleep_apnea, CAST(SUM(dx_gout) AS BIGINT) AS dx_gout FROM patient_rows
