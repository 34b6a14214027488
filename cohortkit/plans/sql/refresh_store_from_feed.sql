-- refresh_store_from_feed
WITH versions AS (
    SELECT patient_id, age, sex, dx_hypertension, dx_type2_diabetes, dx_obesity, dx_heart_failure, dx_hyperlipidemia, dx_atrial_fibrillation, dx_ckd_stage3, dx_covid19_long, dx_hypothyroidism, dx_migraine, dx_sleep_apnea, dx_gout, loaded_at AS as_of, 1 AS stored, doc_id, NULL AS received_at, NULL AS source_file, NULL AS line_no
    FROM patient_documents
    UNION ALL
    SELECT patient_id, age, sex, dx_hypertension, dx_type2_diabetes, dx_obesity, dx_heart_failure, dx_hyperlipidemia, dx_atrial_fibrillation, dx_ckd_stage3, dx_covid19_long, dx_hypothyroidism, dx_migraine, dx_sleep_apnea, dx_gout, recorded_at, 0, NULL, received_at, source_file, line_no FROM patient_rows
), ranked AS (
    SELECT *, MAX(stored) OVER (PARTITION BY patient_id) AS known,
           ROW_NUMBER() OVER (PARTITION BY patient_id ORDER BY as_of DESC, stored DESC, doc_id DESC, received_at DESC, source_file DESC, line_no DESC) AS pos
    FROM versions
)
SELECT patient_id, age, sex, dx_hypertension, dx_type2_diabetes, dx_obesity, dx_heart_failure, dx_hyperlipidemia, dx_atrial_fibrillation, dx_ckd_stage3, dx_covid19_long, dx_hypothyroidism, dx_migraine, dx_sleep_apnea, dx_gout, as_of,
       CASE WHEN stored = 1 THEN 'kept' WHEN known = 1 THEN 'updated' ELSE 'inserted' END AS change
FROM ranked WHERE pos = 1
