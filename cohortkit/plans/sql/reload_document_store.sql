-- reload_document_store
SELECT patient_id, age, sex, dx_hypertension, dx_type2_diabetes, dx_obesity, dx_heart_failure, dx_hyperlipidemia, dx_atrial_fibrillation, dx_ckd_stage3, dx_covid19_long, dx_hypothyroidism, dx_migraine, dx_sleep_apnea, dx_gout, source_file, line_no FROM (SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY patient_id ORDER BY received_at, source_file, line_no) AS rn FROM patient_rows
) WHERE rn = 1)
