-- select_core_columns
SELECT patient_id, age, sex, dx_hypertension, dx_type2_diabetes, dx_obesity, dx_heart_failure FROM patient_rows
