-- disease_share_of_total
WITH clean AS (
    SELECT patient_id, CAST(TRUNC(age) AS INTEGER) AS age, sex, dx_hypertension, dx_type2_diabetes, dx_obesity, dx_heart_failure, dx_hyperlipidemia, dx_atrial_fibrillation, dx_ckd_stage3, dx_covid19_long, dx_hypothyroidism, dx_migraine, dx_sleep_apnea, dx_gout,
           source_file, line_no, recorded_at, received_at
    FROM (SELECT DISTINCT * FROM patient_rows) AS distinct_rows
    WHERE patient_id IS NOT NULL AND age IS NOT NULL AND sex IS NOT NULL AND dx_hypertension IS NOT NULL AND dx_type2_diabetes IS NOT NULL AND dx_obesity IS NOT NULL AND dx_heart_failure IS NOT NULL AND dx_hyperlipidemia IS NOT NULL AND dx_atrial_fibrillation IS NOT NULL AND dx_ckd_stage3 IS NOT NULL AND dx_covid19_long IS NOT NULL AND dx_hypothyroidism IS NOT NULL AND dx_migraine IS NOT NULL AND dx_sleep_apnea IS NOT NULL AND dx_gout IS NOT NULL AND source_file IS NOT NULL AND line_no IS NOT NULL AND recorded_at IS NOT NULL AND received_at IS NOT NULL AND NOT isnan(age)
)
, t AS (SELECT CAST(SUM(dx_hypertension) AS BIGINT) AS h, CAST(SUM(dx_type2_diabetes) AS BIGINT) AS d, CAST(SUM(dx_obesity) AS BIGINT) AS o FROM clean)
SELECT 'dx_hypertension' AS name, h AS n, h::DOUBLE / NULLIF(h + d + o, 0) AS share FROM t
UNION ALL SELECT 'dx_type2_diabetes', d, d::DOUBLE / NULLIF(h + d + o, 0) FROM t
UNION ALL SELECT 'dx_obesity', o, o::DOUBLE / NULLIF(h + d + o, 0) FROM t
