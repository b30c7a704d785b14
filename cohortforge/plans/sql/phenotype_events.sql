-- Condition records coded with a valid descendant of concept 4068155.
SELECT co.condition_occurrence_id, co.person_id, co.condition_concept_id, co.condition_start_date
FROM condition_occurrence AS co
WHERE co.condition_concept_id IN (
    SELECT c.concept_id
    FROM concept AS c
    WHERE c.invalid_reason IS NULL
      AND c.concept_id IN (
        SELECT descendant_concept_id FROM concept_ancestor WHERE ancestor_concept_id = 4068155
      )
)
