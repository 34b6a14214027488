-- episodes_of_care
WITH times AS (
    SELECT DISTINCT patient_id, recorded_at FROM patient_rows WHERE patient_id <> 900000000000
), marked AS (
    SELECT *, CASE WHEN recorded_at - LAG(recorded_at) OVER w <= INTERVAL 30 DAY THEN 0 ELSE 1 END AS new
    FROM times WINDOW w AS (PARTITION BY patient_id ORDER BY recorded_at)
), numbered AS (
    SELECT *, CAST(SUM(new) OVER (PARTITION BY patient_id ORDER BY recorded_at) AS INTEGER) AS episode FROM marked
)
SELECT patient_id, episode, MIN(recorded_at) AS started_at, MAX(recorded_at) AS ended_at, COUNT(*) AS n_records
FROM numbered GROUP BY patient_id, episode
