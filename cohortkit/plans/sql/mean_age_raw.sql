-- mean_age_raw
SELECT AVG(CASE WHEN NOT isnan(age) THEN age END) AS mean_age FROM patient_rows
