-- sex_normalisation_report
SELECT sex,
       CASE WHEN sex IS NULL OR trim(sex) = '' THEN 'missing'
            WHEN lower(trim(sex)) IN ('f', 'female') THEN 'F'
            WHEN lower(trim(sex)) IN ('m', 'male') THEN 'M'
            ELSE 'other' END AS normalised,
       COUNT(*) AS n
FROM patient_rows GROUP BY sex
