-- diagnosis_incidence
WITH records AS (
    UNPIVOT (SELECT patient_id, recorded_at, received_at, source_file, line_no, dx_hypertension, dx_type2_diabetes, dx_obesity, dx_heart_failure, dx_hyperlipidemia, dx_atrial_fibrillation, dx_ckd_stage3, dx_covid19_long, dx_hypothyroidism, dx_migraine, dx_sleep_apnea, dx_gout FROM patient_rows
             WHERE patient_id <> 900000000000)
    ON dx_hypertension, dx_type2_diabetes, dx_obesity, dx_heart_failure, dx_hyperlipidemia, dx_atrial_fibrillation, dx_ckd_stage3, dx_covid19_long, dx_hypothyroidism, dx_migraine, dx_sleep_apnea, dx_gout INTO NAME diagnosis VALUE flag
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY patient_id, diagnosis ORDER BY recorded_at, received_at, source_file, line_no) AS pos
    FROM records
), patients AS (
    SELECT patient_id, diagnosis, MIN(recorded_at) AS start, MAX(recorded_at) AS finish,
           MIN(recorded_at) FILTER (WHERE flag = 1) AS onset
    FROM ranked GROUP BY patient_id, diagnosis
    HAVING MAX(flag) FILTER (WHERE pos = 1) = 0 AND MAX(recorded_at) > MIN(recorded_at)
), names AS (
    SELECT UNNEST(['dx_hypertension', 'dx_type2_diabetes', 'dx_obesity', 'dx_heart_failure', 'dx_hyperlipidemia', 'dx_atrial_fibrillation', 'dx_ckd_stage3', 'dx_covid19_long', 'dx_hypothyroidism', 'dx_migraine', 'dx_sleep_apnea', 'dx_gout']) AS diagnosis
), summed AS (
    SELECT n.diagnosis, COUNT(p.start) AS n_at_risk, COUNT(p.onset) AS n_new,
           COALESCE(SUM((epoch_us(COALESCE(onset, finish)) - epoch_us(start)) / (365.25 * 86400e6)), 0) AS person_years
    FROM names n LEFT JOIN patients p ON p.diagnosis = n.diagnosis GROUP BY n.diagnosis
)
SELECT *, CASE WHEN person_years > 0 THEN n_new * 1000 / person_years END AS rate_per_1000 FROM summed
