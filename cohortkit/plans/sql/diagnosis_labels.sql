-- diagnosis_labels
SELECT name AS column_name, CASE name WHEN 'dx_hypertension' THEN 'Hypertension' WHEN 'dx_type2_diabetes' THEN 'Type2 Diabetes' WHEN 'dx_obesity' THEN 'Obesity' WHEN 'dx_heart_failure' THEN 'Heart Failure' WHEN 'dx_hyperlipidemia' THEN 'Hyperlipidemia' WHEN 'dx_atrial_fibrillation' THEN 'Atrial Fibrillation' WHEN 'dx_ckd_stage3' THEN 'Ckd Stage3' WHEN 'dx_covid19_long' THEN 'Covid19 Long' WHEN 'dx_hypothyroidism' THEN 'Hypothyroidism' WHEN 'dx_migraine' THEN 'Migraine' WHEN 'dx_sleep_apnea' THEN 'Sleep Apnea' WHEN 'dx_gout' THEN 'Gout' END AS label FROM (SELECT UNNEST(['dx_hypertension', 'dx_type2_diabetes', 'dx_obesity', 'dx_heart_failure', 'dx_hyperlipidemia', 'dx_atrial_fibrillation', 'dx_ckd_stage3', 'dx_covid19_long', 'dx_hypothyroidism', 'dx_migraine', 'dx_sleep_apnea', 'dx_gout']) AS name)
