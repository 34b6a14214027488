-- store_records_as_of_load
WITH known AS (
    SELECT d.doc_id, r.*, ROW_NUMBER() OVER (PARTITION BY d.doc_id ORDER BY r.recorded_at DESC, r.received_at DESC, r.source_file DESC, r.line_no DESC) AS pos
    FROM patient_documents d JOIN patient_rows r ON r.patient_id = d.patient_id AND r.received_at <= d.loaded_at
    WHERE d.patient_id <> 900000000000
)
SELECT d.doc_id, d.patient_id, d.loaded_at, k.source_file, k.line_no, k.recorded_at, k.age, k.sex, k.dx_hypertension, k.dx_type2_diabetes, k.dx_obesity, k.dx_heart_failure, k.dx_hyperlipidemia, k.dx_atrial_fibrillation, k.dx_ckd_stage3, k.dx_covid19_long, k.dx_hypothyroidism, k.dx_migraine, k.dx_sleep_apnea, k.dx_gout
FROM patient_documents d LEFT JOIN known k ON k.doc_id = d.doc_id AND k.pos = 1
