-- store_patients_by_sex
SELECT sex AS _id, COUNT(*) AS count FROM patient_documents GROUP BY sex
