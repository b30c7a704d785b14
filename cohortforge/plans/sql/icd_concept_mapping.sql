-- The valid standard condition concept whose name shares most three-letter pieces with each diagnosis title.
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
SELECT icd_code, icd_version, concept_id, similarity FROM mapping
