-- missing_value_shifts
WITH cells AS (
    SELECT CAST(received_at AS DATE) AS day,
           UNNEST([{'column_name': 'patient_id', 'missing': patient_id IS NULL},
                  {'column_name': 'age', 'missing': age IS NULL OR isnan(age)},
                  {'column_name': 'sex', 'missing': sex IS NULL},
                  {'column_name': 'dx_hypertension', 'missing': dx_hypertension IS NULL},
                  {'column_name': 'dx_type2_diabetes', 'missing': dx_type2_diabetes IS NULL},
                  {'column_name': 'dx_obesity', 'missing': dx_obesity IS NULL},
                  {'column_name': 'dx_heart_failure', 'missing': dx_heart_failure IS NULL},
                  {'column_name': 'dx_hyperlipidemia', 'missing': dx_hyperlipidemia IS NULL},
                  {'column_name': 'dx_atrial_fibrillation', 'missing': dx_atrial_fibrillation IS NULL},
                  {'column_name': 'dx_ckd_stage3', 'missing': dx_ckd_stage3 IS NULL},
                  {'column_name': 'dx_covid19_long', 'missing': dx_covid19_long IS NULL},
                  {'column_name': 'dx_hypothyroidism', 'missing': dx_hypothyroidism IS NULL},
                  {'column_name': 'dx_migraine', 'missing': dx_migraine IS NULL},
                  {'column_name': 'dx_sleep_apnea', 'missing': dx_sleep_apnea IS NULL},
                  {'column_name': 'dx_gout', 'missing': dx_gout IS NULL}]) AS c
    FROM patient_rows
), days AS (
    SELECT c.column_name AS column_name, day, COUNT(*) AS n, COUNT(*) FILTER (WHERE c.missing) AS k FROM cells GROUP BY 1, 2
), splits AS (
    SELECT d.column_name, d.day, CAST(SUM(e.n) FILTER (WHERE e.day < d.day) AS DOUBLE) AS n1, CAST(SUM(e.k) FILTER (WHERE e.day < d.day) AS DOUBLE) AS k1,
           CAST(SUM(e.n) FILTER (WHERE e.day >= d.day) AS DOUBLE) AS n2, CAST(SUM(e.k) FILTER (WHERE e.day >= d.day) AS DOUBLE) AS k2
    FROM days d JOIN days e ON e.column_name = d.column_name GROUP BY d.column_name, d.day
), parts AS (
    SELECT column_name, day, side, k, n
    FROM splits, LATERAL (VALUES (1, k1, n1), (1, k2, n2), (-1, k1 + k2, n1 + n2)) AS v(side, k, n)
), fits AS (
    SELECT column_name, day,
           2 * SUM(side * (CASE WHEN k > 0 THEN k * ln(k / n) ELSE 0 END + CASE WHEN n > k THEN (n - k) * ln((n - k) / n) ELSE 0 END)) AS evidence
    FROM parts GROUP BY column_name, day
)
SELECT s.column_name, s.day AS shift_day, s.k1 / s.n1 AS rate_before, s.k2 / s.n2 AS rate_after, f.evidence
FROM splits s JOIN fits f ON f.column_name = s.column_name AND f.day = s.day
WHERE s.n1 > 0 AND s.k2 / s.n2 > s.k1 / s.n1
QUALIFY ROW_NUMBER() OVER (PARTITION BY s.column_name ORDER BY round(f.evidence, 9) DESC, s.day) = 1
