-- Fate of every condition and measurement record in the coded features (root 4068155).
WITH target AS (SELECT DISTINCT descendant_concept_id AS concept_id FROM concept_ancestor WHERE ancestor_concept_id = 4068155),
cases AS (
    SELECT person_id, MIN(condition_start_date) AS index_date
    FROM condition_occurrence
    WHERE condition_concept_id IN (SELECT concept_id FROM concept WHERE invalid_reason IS NULL AND concept_id IN (SELECT concept_id FROM target))
    GROUP BY person_id
),
idx AS (
    SELECT * FROM cases
    UNION ALL
    SELECT person_id, MAX(visit_start_date)
    FROM visit_occurrence
    WHERE person_id IN (SELECT person_id FROM person) AND person_id NOT IN (SELECT person_id FROM cases)
    GROUP BY person_id
),
events AS (
    SELECT 'condition_occurrence' AS table_name, condition_occurrence_id AS id, person_id, condition_concept_id AS concept_id,
           condition_start_date AS day, NULL::DOUBLE AS value
    FROM condition_occurrence
    UNION ALL
    SELECT 'measurement', measurement_id, person_id, measurement_concept_id, measurement_date, value_as_number FROM measurement
),
judged AS (
    SELECT e.*,
           CASE WHEN i.index_date IS NULL THEN 'no index'
                WHEN e.day > i.index_date THEN 'after index'
                WHEN c.concept_id IS NULL THEN 'unknown concept'
                WHEN c.invalid_reason IS NOT NULL THEN 'retired concept'
                WHEN table_name = 'measurement' THEN CASE WHEN value IS NULL THEN 'no value' ELSE 'used' END
                WHEN c.concept_id IN (SELECT concept_id FROM target) THEN 'target'
                ELSE 'used' END AS fate
    FROM events AS e
    LEFT JOIN idx AS i ON i.person_id = e.person_id
    LEFT JOIN concept AS c ON c.concept_id = e.concept_id
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY table_name, fate, person_id, concept_id ORDER BY day DESC, value DESC, id) AS place FROM judged
),
final AS (
    SELECT table_name, person_id,
           CASE WHEN table_name = 'measurement' AND fate = 'used' AND place > 1 THEN 'superseded' ELSE fate END AS fate
    FROM ranked
)
SELECT table_name, fate, COUNT(*) AS n_rows, COUNT(DISTINCT person_id) AS n_persons FROM final GROUP BY table_name, fate
