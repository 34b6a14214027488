-- raw_row_count
SELECT COUNT(*) AS n FROM patient_rows
