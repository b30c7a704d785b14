-- The first 50 measurements near the first visit, in a total order over every column.
WITH fa AS (
    SELECT person_id, MIN(visit_start_date) AS first_adm_date
    FROM visit_occurrence
    GROUP BY person_id
)
SELECT m.person_id, c.concept_name AS measurement_name, m.measurement_date,
       m.value_as_number, u.concept_name AS unit, fa.first_adm_date
FROM measurement AS m
JOIN fa ON fa.person_id = m.person_id
JOIN concept AS c ON c.concept_id = m.measurement_concept_id
LEFT JOIN concept AS u ON u.concept_id = m.unit_concept_id
WHERE m.measurement_date >= fa.first_adm_date
  AND m.measurement_date <= fa.first_adm_date + 2
ORDER BY m.person_id ASC NULLS LAST, m.measurement_date ASC NULLS LAST, measurement_name ASC NULLS LAST,
         m.value_as_number ASC NULLS LAST, unit ASC NULLS LAST, fa.first_adm_date ASC NULLS LAST
LIMIT 50
