-- Valid descendants of concept 4068155 through the closure, root included only by a self row.
SELECT c.concept_id, c.concept_name
FROM concept AS c
WHERE c.invalid_reason IS NULL
  AND c.concept_id IN (
    SELECT descendant_concept_id FROM concept_ancestor WHERE ancestor_concept_id = 4068155
  )
