-- delivery_quality_by_month
SELECT strftime(received_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
       COUNT(*) AS n_rows,
       COUNT(*) - COUNT(DISTINCT (source_file, line_no)) AS n_redelivered,
       COUNT(*) FILTER (WHERE patient_id = 900000000000) AS n_placeholder,
       COUNT(*) FILTER (WHERE patient_id IS NULL) AS n_null_key,
       COUNT(*) FILTER (WHERE received_at - recorded_at > INTERVAL 24 HOURS) AS n_late,
       COUNT(*) FILTER (WHERE NOT (patient_id IS NOT NULL AND age IS NOT NULL AND sex IS NOT NULL AND dx_hypertension IS NOT NULL AND dx_type2_diabetes IS NOT NULL AND dx_obesity IS NOT NULL AND dx_heart_failure IS NOT NULL AND dx_hyperlipidemia IS NOT NULL AND dx_atrial_fibrillation IS NOT NULL AND dx_ckd_stage3 IS NOT NULL AND dx_covid19_long IS NOT NULL AND dx_hypothyroidism IS NOT NULL AND dx_migraine IS NOT NULL AND dx_sleep_apnea IS NOT NULL AND dx_gout IS NOT NULL AND source_file IS NOT NULL AND line_no IS NOT NULL AND recorded_at IS NOT NULL AND received_at IS NOT NULL AND NOT isnan(age))) AS n_incomplete
FROM patient_rows GROUP BY 1
