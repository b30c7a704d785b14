-- The case flag of the patient index per person (root 4068155).
WITH concept_set AS (
    SELECT c.concept_id
    FROM concept AS c
    WHERE c.invalid_reason IS NULL
      AND c.concept_id IN (
        SELECT descendant_concept_id FROM concept_ancestor WHERE ancestor_concept_id = 4068155
      )
),
cases AS (
    SELECT DISTINCT person_id FROM condition_occurrence
    WHERE condition_concept_id IN (SELECT concept_id FROM concept_set)
)
SELECT person_id AS subject_id, 1 AS target_ecg_afib FROM cases
UNION ALL
SELECT p.person_id AS subject_id, 0 AS target_ecg_afib
FROM person AS p
WHERE NOT EXISTS (SELECT 1 FROM cases WHERE cases.person_id = p.person_id)
