-- Latest non-null value per person and valid measurement concept up to the index date (root 4068155).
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
),
latest AS (
    SELECT m.person_id, m.measurement_concept_id, m.value_as_number,
           ROW_NUMBER() OVER (
               PARTITION BY m.person_id, m.measurement_concept_id
               ORDER BY m.measurement_date DESC, m.value_as_number DESC
           ) AS rn
    FROM measurement AS m
    JOIN idx ON idx.person_id = m.person_id AND m.measurement_date <= idx.index_date
    WHERE m.value_as_number IS NOT NULL
),
measurements AS (
    SELECT l.person_id AS subject_id, l.measurement_concept_id,
           'measurement_' || c.concept_name AS feature_name, l.value_as_number AS feature_value
    FROM latest AS l
    JOIN concept AS c ON c.concept_id = l.measurement_concept_id AND c.invalid_reason IS NULL
    WHERE l.rn = 1
)
SELECT subject_id, measurement_concept_id, feature_name, feature_value FROM measurements
