-- Smallest concept id per lower-cased standard concept name.
SELECT LOWER(concept_name) AS match_name, MIN(concept_id) AS matched_concept_id
FROM concept
WHERE standard_concept = 'S'
GROUP BY LOWER(concept_name)
