-- People all of whose applications pass the rule, with their sorted distinct phone numbers.
WITH iv AS (SELECT DISTINCT interview_id, application_id, grade FROM interview),
scored AS (
  SELECT iv.interview_id, iv.application_id,
         CASE WHEN iv.grade IS NULL THEN NULL
              WHEN strip_accents(lower(iv.grade)) = 'a+' THEN 95 WHEN strip_accents(lower(iv.grade)) = 'a' THEN 90
              WHEN strip_accents(lower(iv.grade)) = 'b+' THEN 85 WHEN strip_accents(lower(iv.grade)) = 'b' THEN 80
              WHEN strip_accents(lower(iv.grade)) = 'c+' THEN 75 WHEN strip_accents(lower(iv.grade)) = 'c' THEN 70
              WHEN strip_accents(lower(iv.grade)) = 'd' THEN 60
              ELSE coalesce(TRY_CAST(regexp_extract(iv.grade, '^\s*([+-]?[0-9]+)', 1) AS BIGINT), 0) END AS score
  FROM iv WHERE iv.application_id IN (SELECT application_id FROM job_application)
),
per_app AS (SELECT application_id, avg(score) AS m, count(DISTINCT interview_id) AS n FROM scored GROUP BY application_id),
apps AS (SELECT ja.person_id, ja.job_id, coalesce(pa.m > 70 AND pa.n >= 5, false) AS ok
         FROM job_application ja LEFT JOIN per_app pa ON pa.application_id = ja.application_id
         WHERE ja.person_id IS NOT NULL),
ppl AS (SELECT person_id FROM apps GROUP BY person_id HAVING bool_and(ok) AND bool_or(job_id IS NOT NULL)),
ph AS (SELECT person_id, string_agg(DISTINCT num, ',' ORDER BY num) AS phone_numbers
       FROM (SELECT person_id, trim(unnest(phone_numbers)) AS num FROM person) WHERE num <> '' GROUP BY person_id)
SELECT p.name, p.email, ph.phone_numbers
FROM person p JOIN ppl ON ppl.person_id = p.person_id LEFT JOIN ph ON ph.person_id = p.person_id
