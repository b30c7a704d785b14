-- Case counts at the index, label and matrix stages (root 4068155).
WITH concept_set AS (
    SELECT c.concept_id
    FROM concept AS c
    WHERE c.invalid_reason IS NULL
      AND c.concept_id IN (
        SELECT descendant_concept_id FROM concept_ancestor WHERE ancestor_concept_id = 4068155
      )
),
cases AS (
    SELECT person_id, MIN(condition_start_date) AS index_date, 1 AS is_target
    FROM condition_occurrence
    WHERE condition_concept_id IN (SELECT concept_id FROM concept_set)
    GROUP BY person_id
),
controls AS (
    SELECT p.person_id, MAX(v.visit_start_date) AS index_date, 0 AS is_target
    FROM person AS p
    LEFT JOIN visit_occurrence AS v ON v.person_id = p.person_id
    WHERE NOT EXISTS (SELECT 1 FROM cases WHERE cases.person_id = p.person_id)
    GROUP BY p.person_id
),
idx AS (
    SELECT person_id, index_date, is_target FROM cases
    UNION ALL
    SELECT person_id, index_date, is_target FROM controls
)
SELECT
    (SELECT COUNT(*) FROM idx WHERE is_target = 1) AS cases_in_index,
    (SELECT COUNT(*) FROM idx WHERE is_target = 1) AS cases_in_labels,
    (SELECT COUNT(*) FROM idx JOIN person AS p ON p.person_id = idx.person_id WHERE idx.is_target = 1) AS cases_in_matrix
