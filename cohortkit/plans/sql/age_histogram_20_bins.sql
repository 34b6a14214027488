-- age_histogram_20_bins
WITH clean AS (
    SELECT patient_id, CAST(TRUNC(age) AS INTEGER) AS age, sex, dx_hypertension, dx_type2_diabetes, dx_obesity, dx_heart_failure, dx_hyperlipidemia, dx_atrial_fibrillation, dx_ckd_stage3, dx_covid19_long, dx_hypothyroidism, dx_migraine, dx_sleep_apnea, dx_gout,
           source_file, line_no, recorded_at, received_at
    FROM (SELECT DISTINCT * FROM patient_rows) AS distinct_rows
    WHERE patient_id IS NOT NULL AND age IS NOT NULL AND sex IS NOT NULL AND dx_hypertension IS NOT NULL AND dx_type2_diabetes IS NOT NULL AND dx_obesity IS NOT NULL AND dx_heart_failure IS NOT NULL AND dx_hyperlipidemia IS NOT NULL AND dx_atrial_fibrillation IS NOT NULL AND dx_ckd_stage3 IS NOT NULL AND dx_covid19_long IS NOT NULL AND dx_hypothyroidism IS NOT NULL AND dx_migraine IS NOT NULL AND dx_sleep_apnea IS NOT NULL AND dx_gout IS NOT NULL AND source_file IS NOT NULL AND line_no IS NOT NULL AND recorded_at IS NOT NULL AND received_at IS NOT NULL AND NOT isnan(age)
)
, b0 AS (SELECT MIN(age)::DOUBLE AS lo0, MAX(age)::DOUBLE AS hi0 FROM clean),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0),
bins AS (SELECT CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / 20) AS blo, CASE WHEN i = 19 THEN hi ELSE lo + (i + 1) * ((hi - lo) / 20) END AS bhi FROM b, range(20) t(i))
SELECT bin, blo AS lo, bhi AS hi,
       (SELECT COUNT(*) FROM clean WHERE age >= blo AND (age < bhi OR (bin = 19 AND age <= bhi))) AS n
FROM bins ORDER BY bin
