-- duplicate_patient_keys
SELECT patient_id, COUNT(*) AS n FROM patient_rows GROUP BY patient_id HAVING COUNT(*) > 1
