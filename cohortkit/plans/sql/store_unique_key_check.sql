-- store_unique_key_check
SELECT patient_id, COUNT(*) AS n FROM patient_documents GROUP BY patient_id HAVING COUNT(*) > 1
