-- Earliest valid diagnosis per person under every concept that has descendants.
WITH roots AS (
    SELECT DISTINCT ancestor_concept_id AS root_concept_id
    FROM concept_ancestor
    WHERE min_levels_of_separation >= 1
),
pairs AS (
    SELECT DISTINCT ca.ancestor_concept_id AS root_concept_id, ca.descendant_concept_id AS concept_id
    FROM concept_ancestor AS ca
    JOIN roots AS r ON r.root_concept_id = ca.ancestor_concept_id
    JOIN concept AS c ON c.concept_id = ca.descendant_concept_id AND c.invalid_reason IS NULL
)
SELECT p.root_concept_id, co.person_id, MIN(co.condition_start_date) AS index_date
FROM condition_occurrence AS co
JOIN pairs AS p ON p.concept_id = co.condition_concept_id
GROUP BY p.root_concept_id, co.person_id
