-- Seeded uniform sample of 10,000 patients (seed 42).
WITH sampled AS (
    SELECT subject_id
    FROM patients
    ORDER BY md5('42:' || CAST(subject_id AS VARCHAR)), subject_id
    LIMIT 10000
)
SELECT subject_id FROM sampled
