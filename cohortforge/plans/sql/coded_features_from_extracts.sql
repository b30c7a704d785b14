-- The coded-event features of the raw extracts' patients, after turning the extracts into coded events.
WITH pieces AS (
    SELECT text, list_distinct(flatten([[('  ' || w || ' ')[i : i + 2] FOR i IN range(1, length(w) + 2)] FOR w IN regexp_extract_all(lower(text), '[\p{L}\p{N}]+')])) AS p
    FROM (SELECT long_title AS text FROM d_icd_diagnoses UNION SELECT concept_name FROM concept)
),
candidates AS (
    SELECT concept_id, p FROM concept JOIN pieces ON text = concept_name
    WHERE domain_id = 'Condition' AND standard_concept = 'S' AND invalid_reason IS NULL
),
titles AS (SELECT text, p FROM pieces WHERE text IN (SELECT long_title FROM d_icd_diagnoses)),
shared AS (
    SELECT t.text, c.concept_id, COUNT(*) AS n, ANY_VALUE(len(t.p)) AS nt, ANY_VALUE(len(c.p)) AS nc
    FROM (SELECT text, p, unnest(p) AS piece FROM titles) AS t
    JOIN (SELECT concept_id, p, unnest(p) AS piece FROM candidates) AS c ON c.piece = t.piece
    GROUP BY t.text, c.concept_id
),
best AS (
    SELECT text, concept_id, n / (nt + nc - n) AS similarity,
           ROW_NUMBER() OVER (PARTITION BY text ORDER BY n / (nt + nc - n) DESC, concept_id) AS place
    FROM shared
),
mapping AS (
    SELECT d.icd_code, d.icd_version, b.concept_id, COALESCE(b.similarity, 0) AS similarity
    FROM d_icd_diagnoses AS d
    LEFT JOIN best AS b ON b.text = d.long_title AND b.place = 1
)
,
person AS (SELECT subject_id AS person_id FROM patients),
visit_occurrence AS (SELECT DISTINCT subject_id AS person_id, hadm_id AS visit_occurrence_id, CAST(admittime AS DATE) AS visit_start_date FROM admissions),
condition_occurrence AS (
    SELECT d.subject_id AS person_id, m.concept_id AS condition_concept_id, v.visit_start_date AS condition_start_date
    FROM diagnoses_icd AS d
    JOIN mapping AS m ON m.icd_code = d.icd_code AND m.icd_version = d.icd_version AND m.concept_id IS NOT NULL
    JOIN visit_occurrence AS v ON v.visit_occurrence_id = d.hadm_id
),
measurement AS (
    SELECT l.subject_id AS person_id, k.measurement_concept_id, CAST(l.charttime AS DATE) AS measurement_date, l.valuenum AS value_as_number
    FROM (SELECT DISTINCT labevent_id, subject_id, itemid, charttime, valuenum FROM labevents) AS l
    JOIN (SELECT DISTINCT itemid, measurement_concept_id FROM lab_concept_map) AS k ON k.itemid = l.itemid AND k.measurement_concept_id IS NOT NULL
),
patient_index AS (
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
    )
    SELECT person_id, index_date, is_target FROM cases
    UNION ALL
    SELECT person_id, index_date, is_target FROM controls
),
tall_features AS (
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
    conditions AS (
        SELECT co.person_id AS subject_id, 'condition_' || c.concept_name AS feature_name, 1.0::DOUBLE AS feature_value
        FROM condition_occurrence AS co
        JOIN concept AS c ON c.concept_id = co.condition_concept_id AND c.invalid_reason IS NULL
        JOIN idx ON idx.person_id = co.person_id AND co.condition_start_date <= idx.index_date
        WHERE co.condition_concept_id NOT IN (
            SELECT descendant_concept_id FROM concept_ancestor WHERE ancestor_concept_id = 4068155
        )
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
    SELECT subject_id, feature_name, feature_value FROM conditions
    UNION ALL
    SELECT subject_id, feature_name, feature_value FROM measurements
)
SELECT t.subject_id, i.index_date, i.is_target, t.feature_name, MAX(t.feature_value) AS feature_value
FROM tall_features AS t
JOIN patient_index AS i ON i.person_id = t.subject_id
GROUP BY ALL
