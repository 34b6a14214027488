-- chart_count_labels
SELECT 'sex' AS chart, sex AS bar, COUNT(*) AS n, CAST(COUNT(*) AS VARCHAR) AS label FROM patient_rows GROUP BY sex
UNION ALL
SELECT 'disease', disease, n, CAST(n AS VARCHAR) FROM (
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n DESC NULLS LAST, name) AS INTEGER) AS rank, CASE name WHEN 'dx_hypertension' THEN 'Hypertension' WHEN 'dx_type2_diabetes' THEN 'Type2 Diabetes' WHEN 'dx_obesity' THEN 'Obesity' WHEN 'dx_heart_failure' THEN 'Heart Failure' WHEN 'dx_hyperlipidemia' THEN 'Hyperlipidemia' WHEN 'dx_atrial_fibrillation' THEN 'Atrial Fibrillation' WHEN 'dx_ckd_stage3' THEN 'Ckd Stage3' WHEN 'dx_covid19_long' THEN 'Covid19 Long' WHEN 'dx_hypothyroidism' THEN 'Hypothyroidism' WHEN 'dx_migraine' THEN 'Migraine' WHEN 'dx_sleep_apnea' THEN 'Sleep Apnea' WHEN 'dx_gout' THEN 'Gout' END AS disease, n FROM (SELECT * FROM (SELECT CAST(SUM(dx_hypertension) AS BIGINT) AS dx_hypertension, CAST(SUM(dx_type2_diabetes) AS BIGINT) AS dx_type2_diabetes, CAST(SUM(dx_obesity) AS BIGINT) AS dx_obesity, CAST(SUM(dx_heart_failure) AS BIGINT) AS dx_heart_failure, CAST(SUM(dx_hyperlipidemia) AS BIGINT) AS dx_hyperlipidemia, CAST(SUM(dx_atrial_fibrillation) AS BIGINT) AS dx_atrial_fibrillation, CAST(SUM(dx_ckd_stage3) AS BIGINT) AS dx_ckd_stage3, CAST(SUM(dx_covid19_long) AS BIGINT) AS dx_covid19_long, CAST(SUM(dx_hypothyroidism) AS BIGINT) AS dx_hypothyroidism, CAST(SUM(dx_migraine) AS BIGINT) AS dx_migraine, CAST(SUM(dx_sleep_apnea) AS BIGINT) AS dx_sleep_apnea, CAST(SUM(dx_gout) AS BIGINT) AS dx_gout FROM patient_rows) UNPIVOT INCLUDE NULLS (n FOR name IN (dx_hypertension, dx_type2_diabetes, dx_obesity, dx_heart_failure, dx_hyperlipidemia, dx_atrial_fibrillation, dx_ckd_stage3, dx_covid19_long, dx_hypothyroidism, dx_migraine, dx_sleep_apnea, dx_gout))) ORDER BY n DESC NULLS LAST, name LIMIT 10
)
