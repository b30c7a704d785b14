-- Sampled cohort members with a matching diagnosis in an admission begun by their index time.
WITH sampled AS (
    SELECT subject_id
    FROM patients
    ORDER BY md5('42:' || CAST(subject_id AS VARCHAR)), subject_id
    LIMIT 10000
),
cohort AS (
    SELECT subject_id, hadm_id AS index_visit_id, admittime AS index_date
    FROM (
        SELECT a.subject_id, a.hadm_id, a.admittime,
               ROW_NUMBER() OVER (PARTITION BY a.subject_id ORDER BY a.admittime DESC, a.hadm_id DESC) AS rn
        FROM admissions AS a
        WHERE a.subject_id IN (SELECT subject_id FROM sampled)
    ) AS ranked
    WHERE rn = 1
),
codes AS (
    SELECT icd_code, icd_version
    FROM d_icd_diagnoses
    WHERE position('atrial fibrillation' IN LOWER(long_title)) > 0
),
positives AS (
    SELECT DISTINCT d.subject_id
    FROM diagnoses_icd AS d
    JOIN codes AS k ON k.icd_code = d.icd_code AND k.icd_version = d.icd_version
    JOIN cohort AS ci ON ci.subject_id = d.subject_id
    JOIN admissions AS a ON a.hadm_id = d.hadm_id AND a.admittime <= ci.index_date
)
SELECT subject_id FROM positives
