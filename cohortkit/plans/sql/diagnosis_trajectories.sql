-- diagnosis_trajectories
WITH RECURSIVE named AS (
    SELECT * FROM patient_rows WHERE patient_id <> 900000000000
), followed AS (
    SELECT patient_id FROM named GROUP BY patient_id HAVING COUNT(DISTINCT recorded_at) > 1
), onsets AS (
    SELECT patient_id, diagnosis, MIN(recorded_at) AS onset
    FROM (UNPIVOT (SELECT patient_id, recorded_at, dx_hypertension, dx_type2_diabetes, dx_obesity, dx_heart_failure, dx_hyperlipidemia, dx_atrial_fibrillation, dx_ckd_stage3, dx_covid19_long, dx_hypothyroidism, dx_migraine, dx_sleep_apnea, dx_gout FROM named) ON dx_hypertension, dx_type2_diabetes, dx_obesity, dx_heart_failure, dx_hyperlipidemia, dx_atrial_fibrillation, dx_ckd_stage3, dx_covid19_long, dx_hypothyroidism, dx_migraine, dx_sleep_apnea, dx_gout INTO NAME diagnosis VALUE flag)
    WHERE flag = 1 AND patient_id IN (SELECT patient_id FROM followed)
    GROUP BY patient_id, diagnosis
), shown AS (
    SELECT patient_id, diagnosis AS sequence, 1 AS length, onset FROM onsets
    UNION ALL
    SELECT s.patient_id, s.sequence || '>' || o.diagnosis, s.length + 1, o.onset
    FROM shown s JOIN onsets o ON o.patient_id = s.patient_id AND o.onset > s.onset
), counts AS (
    SELECT sequence, length, COUNT(*) AS n FROM shown WHERE length > 1 GROUP BY sequence, length
), total AS (
    SELECT COUNT(*) AS n FROM followed
)
SELECT c.sequence, c.length, c.n, c.n / t.n AS share, COALESCE(r.n, 0) AS n_reversed
FROM counts c CROSS JOIN total t
LEFT JOIN counts r ON r.sequence = array_to_string(list_reverse(string_split(c.sequence, '>')), '>')
WHERE c.n >= 0.01 * t.n
