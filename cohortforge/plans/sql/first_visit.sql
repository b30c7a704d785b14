-- Earliest visit start date per person.
SELECT person_id, MIN(visit_start_date) AS first_adm_date
FROM visit_occurrence
GROUP BY person_id
