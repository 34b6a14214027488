-- age_box_by_hypertension
WITH clean AS (
    SELECT patient_id, CAST(TRUNC(age) AS INTEGER) AS age, sex, dx_hypertension, dx_type2_diabetes, dx_obesity, dx_heart_failure, dx_hyperlipidemia, dx_atrial_fibrillation, dx_ckd_stage3, dx_covid19_long, dx_hypothyroidism, dx_migraine, dx_sleep_apnea, dx_gout,
           source_file, line_no, recorded_at, received_at
    FROM (SELECT DISTINCT * FROM patient_rows) AS distinct_rows
    WHERE patient_id IS NOT NULL AND age IS NOT NULL AND sex IS NOT NULL AND dx_hypertension IS NOT NULL AND dx_type2_diabetes IS NOT NULL AND dx_obesity IS NOT NULL AND dx_heart_failure IS NOT NULL AND dx_hyperlipidemia IS NOT NULL AND dx_atrial_fibrillation IS NOT NULL AND dx_ckd_stage3 IS NOT NULL AND dx_covid19_long IS NOT NULL AND dx_hypothyroidism IS NOT NULL AND dx_migraine IS NOT NULL AND dx_sleep_apnea IS NOT NULL AND dx_gout IS NOT NULL AND source_file IS NOT NULL AND line_no IS NOT NULL AND recorded_at IS NOT NULL AND received_at IS NOT NULL AND NOT isnan(age)
)
, q AS (
    SELECT dx_hypertension, quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median, quantile_cont(age, 0.75) AS q3
    FROM clean GROUP BY 1
), f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM q),
w AS (
    SELECT f.dx_hypertension, f.q1, f.median, f.q3,
           LEAST(MIN(c.age) FILTER (WHERE c.age >= f.lo_f), f.q1)::DOUBLE AS whisker_lo,
           GREATEST(MAX(c.age) FILTER (WHERE c.age <= f.hi_f), f.q3)::DOUBLE AS whisker_hi
    FROM f JOIN clean c ON c.dx_hypertension = f.dx_hypertension
    GROUP BY f.dx_hypertension, f.q1, f.median, f.q3, f.lo_f, f.hi_f
)
SELECT w.dx_hypertension, w.q1, w.median, w.q3, w.whisker_lo, w.whisker_hi,
       (SELECT COUNT(*) FROM clean c WHERE c.dx_hypertension = w.dx_hypertension AND (c.age < w.whisker_lo OR c.age > w.whisker_hi)) AS n_outliers
FROM w
