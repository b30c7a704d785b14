-- Earliest valid phenotype diagnosis per person (root 4068155).
SELECT co.person_id, MIN(co.condition_start_date) AS index_date, 1 AS is_target
FROM condition_occurrence AS co
WHERE co.condition_concept_id IN (
    SELECT c.concept_id
    FROM concept AS c
    WHERE c.invalid_reason IS NULL
      AND c.concept_id IN (
        SELECT descendant_concept_id FROM concept_ancestor WHERE ancestor_concept_id = 4068155
      )
)
GROUP BY co.person_id
