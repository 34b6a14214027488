-- store_patient_count
SELECT COUNT(*) AS n FROM patient_documents
