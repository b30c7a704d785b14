-- Latest visit date of every person who is not a case (root 4068155).
WITH cases AS (
    SELECT DISTINCT co.person_id
    FROM condition_occurrence AS co
    WHERE co.condition_concept_id IN (
        SELECT c.concept_id
        FROM concept AS c
        WHERE c.invalid_reason IS NULL
          AND c.concept_id IN (
            SELECT descendant_concept_id FROM concept_ancestor WHERE ancestor_concept_id = 4068155
          )
    )
)
SELECT p.person_id, MAX(v.visit_start_date) AS index_date, 0 AS is_target
FROM person AS p
LEFT JOIN visit_occurrence AS v ON v.person_id = p.person_id
WHERE NOT EXISTS (SELECT 1 FROM cases WHERE cases.person_id = p.person_id)
GROUP BY p.person_id
