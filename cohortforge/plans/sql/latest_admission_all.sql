-- Latest admission of every admitted patient.
WITH cohort AS (
    SELECT subject_id, hadm_id AS index_visit_id, admittime AS index_date
    FROM (
        SELECT a.subject_id, a.hadm_id, a.admittime,
               ROW_NUMBER() OVER (PARTITION BY a.subject_id ORDER BY a.admittime DESC, a.hadm_id DESC) AS rn
        FROM admissions AS a
        WHERE a.subject_id IN (SELECT subject_id FROM patients)
    ) AS ranked
    WHERE rn = 1
)
SELECT subject_id, index_visit_id, index_date FROM cohort
