-- Conditions and latest measurements as known at every visit, without codes below root 4068155.
WITH v AS (SELECT DISTINCT person_id, visit_occurrence_id, visit_start_date AS index_date FROM visit_occurrence),
valid AS (SELECT concept_id, concept_name FROM concept WHERE invalid_reason IS NULL),
latest AS (
    SELECT v.*, m.measurement_concept_id AS concept_id, arg_max(m.value_as_number, (m.measurement_date, m.value_as_number)) AS value
    FROM v
    JOIN measurement AS m ON m.person_id = v.person_id AND m.measurement_date <= v.index_date
    WHERE m.value_as_number IS NOT NULL
    GROUP BY ALL
),
tall AS (
    SELECT v.*, 'condition_' || n.concept_name AS feature_name, 1.0::DOUBLE AS feature_value
    FROM v
    JOIN condition_occurrence AS c ON c.person_id = v.person_id AND c.condition_start_date <= v.index_date
    JOIN valid AS n ON n.concept_id = c.condition_concept_id
    WHERE c.condition_concept_id NOT IN (SELECT descendant_concept_id FROM concept_ancestor
                                         WHERE ancestor_concept_id = 4068155 AND descendant_concept_id IS NOT NULL)
    UNION ALL
    SELECT person_id, visit_occurrence_id, index_date, 'measurement_' || n.concept_name, value
    FROM latest
    JOIN valid AS n ON n.concept_id = latest.concept_id
)
SELECT person_id, visit_occurrence_id, index_date, feature_name, MAX(feature_value) AS feature_value
FROM tall
GROUP BY ALL
