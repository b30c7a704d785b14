-- Latest numeric result per subject and lab item over the whole lab table.
SELECT subject_id, itemid, charttime, valuenum
FROM (
    SELECT subject_id, itemid, charttime, valuenum,
           ROW_NUMBER() OVER (PARTITION BY subject_id, itemid ORDER BY charttime DESC, valuenum DESC) AS rn
    FROM labevents
    WHERE valuenum IS NOT NULL
) AS ranked
WHERE rn = 1
