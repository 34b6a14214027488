-- flag_rate_by_sex
SELECT sex, 'dx_hypertension' AS flag, CAST(SUM(dx_hypertension) AS BIGINT) AS cases, COUNT(dx_hypertension) AS n, CAST(SUM(dx_hypertension) AS DOUBLE) / NULLIF(COUNT(dx_hypertension), 0) AS rate FROM patient_rows GROUP BY ALL
UNION ALL
SELECT sex, 'dx_type2_diabetes' AS flag, CAST(SUM(dx_type2_diabetes) AS BIGINT) AS cases, COUNT(dx_type2_diabetes) AS n, CAST(SUM(dx_type2_diabetes) AS DOUBLE) / NULLIF(COUNT(dx_type2_diabetes), 0) AS rate FROM patient_rows GROUP BY ALL
UNION ALL
SELECT sex, 'dx_obesity' AS flag, CAST(SUM(dx_obesity) AS BIGINT) AS cases, COUNT(dx_obesity) AS n, CAST(SUM(dx_obesity) AS DOUBLE) / NULLIF(COUNT(dx_obesity), 0) AS rate FROM patient_rows GROUP BY ALL
UNION ALL
SELECT sex, 'dx_heart_failure' AS flag, CAST(SUM(dx_heart_failure) AS BIGINT) AS cases, COUNT(dx_heart_failure) AS n, CAST(SUM(dx_heart_failure) AS DOUBLE) / NULLIF(COUNT(dx_heart_failure), 0) AS rate FROM patient_rows GROUP BY ALL
UNION ALL
SELECT sex, 'dx_hyperlipidemia' AS flag, CAST(SUM(dx_hyperlipidemia) AS BIGINT) AS cases, COUNT(dx_hyperlipidemia) AS n, CAST(SUM(dx_hyperlipidemia) AS DOUBLE) / NULLIF(COUNT(dx_hyperlipidemia), 0) AS rate FROM patient_rows GROUP BY ALL
UNION ALL
SELECT sex, 'dx_atrial_fibrillation' AS flag, CAST(SUM(dx_atrial_fibrillation) AS BIGINT) AS cases, COUNT(dx_atrial_fibrillation) AS n, CAST(SUM(dx_atrial_fibrillation) AS DOUBLE) / NULLIF(COUNT(dx_atrial_fibrillation), 0) AS rate FROM patient_rows GROUP BY ALL
UNION ALL
SELECT sex, 'dx_ckd_stage3' AS flag, CAST(SUM(dx_ckd_stage3) AS BIGINT) AS cases, COUNT(dx_ckd_stage3) AS n, CAST(SUM(dx_ckd_stage3) AS DOUBLE) / NULLIF(COUNT(dx_ckd_stage3), 0) AS rate FROM patient_rows GROUP BY ALL
UNION ALL
SELECT sex, 'dx_covid19_long' AS flag, CAST(SUM(dx_covid19_long) AS BIGINT) AS cases, COUNT(dx_covid19_long) AS n, CAST(SUM(dx_covid19_long) AS DOUBLE) / NULLIF(COUNT(dx_covid19_long), 0) AS rate FROM patient_rows GROUP BY ALL
UNION ALL
SELECT sex, 'dx_hypothyroidism' AS flag, CAST(SUM(dx_hypothyroidism) AS BIGINT) AS cases, COUNT(dx_hypothyroidism) AS n, CAST(SUM(dx_hypothyroidism) AS DOUBLE) / NULLIF(COUNT(dx_hypothyroidism), 0) AS rate FROM patient_rows GROUP BY ALL
UNION ALL
SELECT sex, 'dx_migraine' AS flag, CAST(SUM(dx_migraine) AS BIGINT) AS cases, COUNT(dx_migraine) AS n, CAST(SUM(dx_migraine) AS DOUBLE) / NULLIF(COUNT(dx_migraine), 0) AS rate FROM patient_rows GROUP BY ALL
UNION ALL
SELECT sex, 'dx_sleep_apnea' AS flag, CAST(SUM(dx_sleep_apnea) AS BIGINT) AS cases, COUNT(dx_sleep_apnea) AS n, CAST(SUM(dx_sleep_apnea) AS DOUBLE) / NULLIF(COUNT(dx_sleep_apnea), 0) AS rate FROM patient_rows GROUP BY ALL
UNION ALL
SELECT sex, 'dx_gout' AS flag, CAST(SUM(dx_gout) AS BIGINT) AS cases, COUNT(dx_gout) AS n, CAST(SUM(dx_gout) AS DOUBLE) / NULLIF(COUNT(dx_gout), 0) AS rate FROM patient_rows GROUP BY ALL
