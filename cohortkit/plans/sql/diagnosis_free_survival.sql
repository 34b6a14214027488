-- diagnosis_free_survival
WITH records AS (
    UNPIVOT (SELECT patient_id, recorded_at, received_at, source_file, line_no, dx_hypertension, dx_type2_diabetes, dx_obesity, dx_heart_failure, dx_hyperlipidemia, dx_atrial_fibrillation, dx_ckd_stage3, dx_covid19_long, dx_hypothyroidism, dx_migraine, dx_sleep_apnea, dx_gout
             FROM patient_rows WHERE patient_id <> 900000000000)
    ON dx_hypertension, dx_type2_diabetes, dx_obesity, dx_heart_failure, dx_hyperlipidemia, dx_atrial_fibrillation, dx_ckd_stage3, dx_covid19_long, dx_hypothyroidism, dx_migraine, dx_sleep_apnea, dx_gout INTO NAME diagnosis VALUE flag
), patients AS (
    SELECT patient_id, diagnosis, MIN(recorded_at) AS start, MAX(recorded_at) AS finish, MIN(recorded_at) FILTER (WHERE flag = 1) AS onset
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY patient_id, diagnosis ORDER BY recorded_at, received_at, source_file, line_no) AS pos FROM records)
    GROUP BY patient_id, diagnosis
    HAVING MAX(flag) FILTER (WHERE pos = 1) = 0 AND MAX(recorded_at) > MIN(recorded_at)
), followed AS (
    SELECT diagnosis, onset IS NOT NULL AS new, CAST((epoch_us(COALESCE(onset, finish)) - epoch_us(start)) // 86400000000 AS INTEGER) AS day FROM patients
), days AS (
    SELECT c.diagnosis, c.day, (SELECT COUNT(*) FROM followed f WHERE f.diagnosis = c.diagnosis AND f.day >= c.day) AS n_at_risk, COUNT(*) AS n_new
    FROM followed c WHERE new GROUP BY c.diagnosis, c.day
)
SELECT *, PRODUCT(1 - n_new / n_at_risk) OVER (PARTITION BY diagnosis ORDER BY day) AS survival FROM days
