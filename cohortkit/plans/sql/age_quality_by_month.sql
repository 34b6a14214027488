-- age_quality_by_month
SELECT strftime(received_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
       COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE age IS NULL OR isnan(age)) AS n_missing,
       COUNT(*) FILTER (WHERE NOT isnan(age) AND age <= 0) AS n_not_positive,
       COUNT(*) FILTER (WHERE NOT isnan(age) AND age > 101) AS n_above_101,
       COUNT(*) FILTER (WHERE NOT isnan(age) AND age <> floor(age)) AS n_fractional
FROM patient_rows GROUP BY 1
