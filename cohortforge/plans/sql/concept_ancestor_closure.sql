-- Hierarchy closure rebuilt from direct links, with the fewest and most links on any path.
WITH RECURSIVE links AS (
    SELECT DISTINCT ancestor_concept_id AS a, descendant_concept_id AS d
    FROM concept_ancestor
    WHERE min_levels_of_separation = 1
),
walks(a, d, depth) AS (
    SELECT a, d, 1 FROM links
    UNION
    SELECT w.a, l.d, w.depth + 1 FROM walks AS w JOIN links AS l ON l.a = w.d
)
SELECT a AS ancestor_concept_id, d AS descendant_concept_id,
       CAST(MIN(depth) AS INTEGER) AS min_levels_of_separation,
       CAST(MAX(depth) AS INTEGER) AS max_levels_of_separation
FROM walks
GROUP BY a, d
UNION ALL
SELECT DISTINCT ancestor_concept_id, descendant_concept_id, 0, 0
FROM concept_ancestor
WHERE min_levels_of_separation = 0 AND ancestor_concept_id = descendant_concept_id
