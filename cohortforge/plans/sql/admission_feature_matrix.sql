-- Every admission with the label known by then and the latest panel labs of the 180 days before.
WITH a AS (SELECT DISTINCT subject_id, hadm_id, admittime FROM admissions),
cases AS (
    SELECT d.subject_id, MIN(b.admittime) AS since
    FROM diagnoses_icd AS d
    JOIN d_icd_diagnoses AS k ON k.icd_code = d.icd_code AND k.icd_version = d.icd_version
    JOIN admissions AS b ON b.hadm_id = d.hadm_id
    WHERE LOWER(k.long_title) LIKE '%atrial fibrillation%'
    GROUP BY d.subject_id
),
lab AS (
    SELECT a.subject_id, a.hadm_id, a.admittime, l.itemid, arg_max(l.valuenum, (l.charttime, l.valuenum)) AS v
    FROM a
    JOIN labevents AS l ON l.subject_id = a.subject_id
        AND l.valuenum IS NOT NULL AND l.charttime BETWEEN a.admittime - INTERVAL 180 DAY AND a.admittime
    GROUP BY ALL
)
SELECT a.subject_id, a.hadm_id, a.admittime AS index_date,
       CASE WHEN cases.since <= a.admittime THEN 1 ELSE 0 END AS target_ecg_afib,
       MAX(lab.v) FILTER (lab.itemid = 51249) AS "MCHC",
       MAX(lab.v) FILTER (lab.itemid = 51277) AS "RDW",
       MAX(lab.v) FILTER (lab.itemid = 51006) AS "Urea Nitrogen",
       MAX(lab.v) FILTER (lab.itemid = 51301) AS "White Blood Cells"
FROM a
LEFT JOIN cases ON cases.subject_id = a.subject_id
LEFT JOIN lab ON lab.subject_id = a.subject_id AND lab.hadm_id = a.hadm_id AND lab.admittime = a.admittime
GROUP BY a.subject_id, a.hadm_id, a.admittime, cases.since
