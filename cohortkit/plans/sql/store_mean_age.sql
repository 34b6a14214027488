-- store_mean_age
SELECT NULL::VARCHAR AS _id, AVG(CASE WHEN NOT isnan(age) THEN age END) AS avg_age FROM patient_documents HAVING COUNT(*) > 0
