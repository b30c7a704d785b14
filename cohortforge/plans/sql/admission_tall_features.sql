-- Latest panel lab of the 180 days up to every admission.
SELECT a.subject_id, a.hadm_id, a.admittime AS index_date,
       CASE l.itemid WHEN 51301 THEN 'White Blood Cells' WHEN 51277 THEN 'RDW' WHEN 51249 THEN 'MCHC' ELSE 'Urea Nitrogen' END AS feature_name,
       arg_max(l.valuenum, (l.charttime, l.valuenum)) AS feature_value
FROM (SELECT DISTINCT subject_id, hadm_id, admittime FROM admissions) AS a
JOIN labevents AS l ON l.subject_id = a.subject_id
WHERE l.itemid IN (51301, 51277, 51249, 51006)
  AND l.valuenum IS NOT NULL
  AND l.charttime BETWEEN a.admittime - INTERVAL 180 DAY AND a.admittime
GROUP BY a.subject_id, a.hadm_id, a.admittime, l.itemid
