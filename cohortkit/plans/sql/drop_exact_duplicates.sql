-- drop_exact_duplicates
SELECT DISTINCT * FROM patient_rows
