-- Jobs posted over a month ago whose pooled fine-scale interviews fail the rule; NOT IN keeps SQL's null rule.
WITH iv AS (SELECT DISTINCT interview_id, application_id, grade FROM interview),
scored AS (
  SELECT iv.interview_id, ja.job_id,
         CASE WHEN iv.grade IS NULL THEN NULL
              WHEN strip_accents(lower(iv.grade)) = 'a+' THEN 95 WHEN strip_accents(lower(iv.grade)) = 'a' THEN 90
              WHEN strip_accents(lower(iv.grade)) = 'b+' THEN 85 WHEN strip_accents(lower(iv.grade)) = 'b' THEN 80
              WHEN strip_accents(lower(iv.grade)) = 'c+' THEN 75 WHEN strip_accents(lower(iv.grade)) = 'c' THEN 70
              WHEN strip_accents(lower(iv.grade)) = 'd' THEN 60
              ELSE coalesce(TRY_CAST(regexp_extract(iv.grade, '^\s*([+-]?[0-9]+)', 1) AS BIGINT), 0) END AS score
  FROM iv JOIN job_application ja ON ja.application_id = iv.application_id
),
passing AS (SELECT job_id FROM scored GROUP BY job_id HAVING avg(score) > 70 AND count(DISTINCT interview_id) >= 5)
SELECT job_id, description FROM job_position
WHERE posted_date < CAST(current_date - INTERVAL 1 MONTH AS DATE)
  AND job_id NOT IN (SELECT job_id FROM passing)
