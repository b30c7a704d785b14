-- Measurements from each person's first visit date up to two days later, with concept and unit names.
WITH fa AS (
    SELECT person_id, MIN(visit_start_date) AS first_adm_date
    FROM visit_occurrence
    GROUP BY person_id
)
SELECT m.measurement_id, m.person_id, c.concept_name AS measurement_name, m.measurement_date,
       m.value_as_number, u.concept_name AS unit, fa.first_adm_date
FROM measurement AS m
JOIN fa ON fa.person_id = m.person_id
JOIN concept AS c ON c.concept_id = m.measurement_concept_id
LEFT JOIN concept AS u ON u.concept_id = m.unit_concept_id
WHERE m.measurement_date >= fa.first_adm_date
  AND m.measurement_date <= fa.first_adm_date + 2
