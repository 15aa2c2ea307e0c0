-- People whose fine-scale interviews pooled over all applications pass the rule.
WITH iv AS (SELECT DISTINCT interview_id, application_id, grade FROM interview),
scored AS (
  SELECT iv.interview_id, ja.person_id,
         CASE WHEN iv.grade IS NULL THEN NULL
              WHEN strip_accents(lower(iv.grade)) = 'a+' THEN 95 WHEN strip_accents(lower(iv.grade)) = 'a' THEN 90
              WHEN strip_accents(lower(iv.grade)) = 'b+' THEN 85 WHEN strip_accents(lower(iv.grade)) = 'b' THEN 80
              WHEN strip_accents(lower(iv.grade)) = 'c+' THEN 75 WHEN strip_accents(lower(iv.grade)) = 'c' THEN 70
              WHEN strip_accents(lower(iv.grade)) = 'd' THEN 60
              ELSE coalesce(TRY_CAST(regexp_extract(iv.grade, '^\s*([+-]?[0-9]+)', 1) AS BIGINT), 0) END AS score
  FROM iv JOIN job_application ja ON ja.application_id = iv.application_id
),
sel AS (SELECT person_id FROM scored GROUP BY person_id HAVING avg(score) > 70 AND count(DISTINCT interview_id) >= 5)
SELECT name AS interviewee_name, email AS interviewee_email, person_id FROM person
WHERE person_id IN (SELECT person_id FROM sel)
