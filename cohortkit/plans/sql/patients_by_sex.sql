-- patients_by_sex
SELECT sex, COUNT(*) AS n FROM patient_rows GROUP BY sex
