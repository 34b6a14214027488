-- store_drift_check
WITH first AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY patient_id ORDER BY received_at, source_file, line_no) AS rn FROM patient_rows
    ) WHERE rn = 1
), pairs AS (
    SELECT d.patient_id, list_filter([CASE WHEN d.age IS DISTINCT FROM f.age THEN 'age' END, CASE WHEN d.sex IS DISTINCT FROM f.sex THEN 'sex' END, CASE WHEN d.dx_hypertension IS DISTINCT FROM f.dx_hypertension THEN 'dx_hypertension' END, CASE WHEN d.dx_type2_diabetes IS DISTINCT FROM f.dx_type2_diabetes THEN 'dx_type2_diabetes' END, CASE WHEN d.dx_obesity IS DISTINCT FROM f.dx_obesity THEN 'dx_obesity' END, CASE WHEN d.dx_heart_failure IS DISTINCT FROM f.dx_heart_failure THEN 'dx_heart_failure' END, CASE WHEN d.dx_hyperlipidemia IS DISTINCT FROM f.dx_hyperlipidemia THEN 'dx_hyperlipidemia' END, CASE WHEN d.dx_atrial_fibrillation IS DISTINCT FROM f.dx_atrial_fibrillation THEN 'dx_atrial_fibrillation' END, CASE WHEN d.dx_ckd_stage3 IS DISTINCT FROM f.dx_ckd_stage3 THEN 'dx_ckd_stage3' END, CASE WHEN d.dx_covid19_long IS DISTINCT FROM f.dx_covid19_long THEN 'dx_covid19_long' END, CASE WHEN d.dx_hypothyroidism IS DISTINCT FROM f.dx_hypothyroidism THEN 'dx_hypothyroidism' END, CASE WHEN d.dx_migraine IS DISTINCT FROM f.dx_migraine THEN 'dx_migraine' END, CASE WHEN d.dx_sleep_apnea IS DISTINCT FROM f.dx_sleep_apnea THEN 'dx_sleep_apnea' END, CASE WHEN d.dx_gout IS DISTINCT FROM f.dx_gout THEN 'dx_gout' END], lambda x: x IS NOT NULL) AS names
    FROM patient_documents d JOIN first f ON d.patient_id = f.patient_id
)
SELECT patient_id, len(names) > 0 AS differs, array_to_string(names, ',') AS differing_columns FROM pairs
