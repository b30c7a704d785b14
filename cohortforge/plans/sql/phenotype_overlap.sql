-- Persons shared by each pair of phenotypes, exact for up to 32,767 persons each.
WITH members AS (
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
),
sizes AS (SELECT root_concept_id, COUNT(*) AS n FROM members GROUP BY root_concept_id)
SELECT a.root_concept_id AS first_concept_id, b.root_concept_id AS second_concept_id, s.n AS n_first, t.n AS n_second, COUNT(*) AS n_both
FROM members AS a
JOIN members AS b ON b.person_id = a.person_id AND b.root_concept_id > a.root_concept_id
JOIN sizes AS s ON s.root_concept_id = a.root_concept_id
JOIN sizes AS t ON t.root_concept_id = b.root_concept_id
WHERE NOT EXISTS (SELECT 1 FROM concept_ancestor AS ca
                  WHERE (ca.ancestor_concept_id, ca.descendant_concept_id) IN
                        ((a.root_concept_id, b.root_concept_id), (b.root_concept_id, a.root_concept_id)))
GROUP BY ALL
