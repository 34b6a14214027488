-- store_hypertension_counts
SELECT dx_hypertension AS _id, COUNT(*) AS count FROM patient_documents GROUP BY dx_hypertension
