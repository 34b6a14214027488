-- patient_history
WITH last_arrived AS (
    SELECT * FROM patient_rows WHERE patient_id <> 900000000000
    QUALIFY ROW_NUMBER() OVER (PARTITION BY patient_id, recorded_at ORDER BY received_at DESC, source_file DESC, line_no DESC) = 1
), states AS (
    SELECT *, ROW(age, sex, dx_hypertension, dx_type2_diabetes, dx_obesity, dx_heart_failure, dx_hyperlipidemia, dx_atrial_fibrillation, dx_ckd_stage3, dx_covid19_long, dx_hypothyroidism, dx_migraine, dx_sleep_apnea, dx_gout) AS state FROM last_arrived
), changes AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY patient_id ORDER BY recorded_at)
    QUALIFY ROW_NUMBER() OVER w = 1 OR LAG(state) OVER w IS DISTINCT FROM state
)
SELECT patient_id, age, sex, dx_hypertension, dx_type2_diabetes, dx_obesity, dx_heart_failure, dx_hyperlipidemia, dx_atrial_fibrillation, dx_ckd_stage3, dx_covid19_long, dx_hypothyroidism, dx_migraine, dx_sleep_apnea, dx_gout, recorded_at AS valid_from,
       LEAD(recorded_at) OVER (PARTITION BY patient_id ORDER BY recorded_at) AS valid_to
FROM changes
