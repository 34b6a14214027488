-- count_by_sex_and_hypertension
SELECT sex, dx_hypertension, COUNT(*) AS n FROM patient_rows GROUP BY sex, dx_hypertension
