-- age_adjusted_diagnosis_associations
WITH clean AS (
    SELECT * REPLACE (CAST(TRUNC(age) AS INTEGER) AS age) FROM (SELECT DISTINCT * FROM patient_rows)
    WHERE NOT isnan(age) AND patient_id IS NOT NULL AND sex IS NOT NULL AND source_file IS NOT NULL AND line_no IS NOT NULL
      AND recorded_at IS NOT NULL AND received_at IS NOT NULL
      AND dx_hypertension IS NOT NULL AND dx_type2_diabetes IS NOT NULL AND dx_obesity IS NOT NULL AND dx_heart_failure IS NOT NULL
      AND dx_hyperlipidemia IS NOT NULL AND dx_atrial_fibrillation IS NOT NULL AND dx_ckd_stage3 IS NOT NULL AND dx_covid19_long IS NOT NULL
      AND dx_hypothyroidism IS NOT NULL AND dx_migraine IS NOT NULL AND dx_sleep_apnea IS NOT NULL AND dx_gout IS NOT NULL
), names AS (
    SELECT UNNEST(range(1, 13)) AS pos, UNNEST(['dx_hypertension', 'dx_type2_diabetes', 'dx_obesity', 'dx_heart_failure', 'dx_hyperlipidemia', 'dx_atrial_fibrillation', 'dx_ckd_stage3', 'dx_covid19_long', 'dx_hypothyroidism', 'dx_migraine', 'dx_sleep_apnea', 'dx_gout']) AS name
), pairs AS (
    SELECT a.pos AS i, b.pos AS j, a.name AS col_a, b.name AS col_b FROM names a JOIN names b ON a.pos < b.pos
), vectors AS (
    SELECT age, [dx_hypertension, dx_type2_diabetes, dx_obesity, dx_heart_failure, dx_hyperlipidemia, dx_atrial_fibrillation, dx_ckd_stage3, dx_covid19_long, dx_hypothyroidism, dx_migraine, dx_sleep_apnea, dx_gout] AS v FROM clean
), strata AS (
    SELECT col_a, col_b, age, COUNT(*) AS t,
           COUNT(*) FILTER (WHERE v[i] = 1 AND v[j] = 1) AS a, COUNT(*) FILTER (WHERE v[i] = 1 AND v[j] <> 1) AS b,
           COUNT(*) FILTER (WHERE v[i] <> 1 AND v[j] = 1) AS c, COUNT(*) FILTER (WHERE v[i] <> 1 AND v[j] <> 1) AS d
    FROM vectors CROSS JOIN pairs GROUP BY col_a, col_b, age
)
SELECT col_a, col_b, CAST(SUM(a) AS BIGINT) AS n_both,
       CAST(SUM(a) AS DOUBLE) * SUM(d) / NULLIF(CAST(SUM(b) AS DOUBLE) * SUM(c), 0) AS crude_odds_ratio,
       SUM(CAST(a AS DOUBLE) * d / t) / NULLIF(SUM(CAST(b AS DOUBLE) * c / t), 0) AS adjusted_odds_ratio
FROM strata GROUP BY col_a, col_b
