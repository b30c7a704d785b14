-- Diagnosis codes whose lower-cased title contains 'atrial fibrillation'.
SELECT icd_code, icd_version, long_title
FROM d_icd_diagnoses
WHERE position('atrial fibrillation' IN LOWER(long_title)) > 0
