-- People whose coarse-scale mean over at least two interviews exceeds 70.
WITH iv AS (SELECT DISTINCT interview_id, application_id, grade FROM interview),
scored AS (
  SELECT iv.interview_id, ja.person_id,
         CASE WHEN strip_accents(lower(iv.grade)) = 'a+' THEN 95 WHEN strip_accents(lower(iv.grade)) = 'a' THEN 90
              WHEN strip_accents(lower(iv.grade)) = 'b' THEN 80 WHEN strip_accents(lower(iv.grade)) = 'c' THEN 70
              ELSE 0 END AS score
  FROM iv JOIN job_application ja ON ja.application_id = iv.application_id
),
sel AS (SELECT person_id FROM scored GROUP BY person_id HAVING avg(score) > 70 AND count(DISTINCT interview_id) >= 2)
SELECT name, person_id FROM person WHERE person_id IN (SELECT person_id FROM sel)
