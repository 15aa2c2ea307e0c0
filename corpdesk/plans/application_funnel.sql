-- Per job: applications, applications with an interview, applications passing the fine-scale rule.
WITH iv AS (SELECT DISTINCT interview_id, application_id, grade FROM interview),
scored AS (
  SELECT iv.interview_id, iv.application_id,
         CASE WHEN iv.grade IS NULL THEN NULL
              WHEN strip_accents(lower(iv.grade)) = 'a+' THEN 95 WHEN strip_accents(lower(iv.grade)) = 'a' THEN 90
              WHEN strip_accents(lower(iv.grade)) = 'b+' THEN 85 WHEN strip_accents(lower(iv.grade)) = 'b' THEN 80
              WHEN strip_accents(lower(iv.grade)) = 'c+' THEN 75 WHEN strip_accents(lower(iv.grade)) = 'c' THEN 70
              WHEN strip_accents(lower(iv.grade)) = 'd' THEN 60
              ELSE coalesce(TRY_CAST(regexp_extract(iv.grade, '^\s*([+-]?[0-9]+)', 1) AS BIGINT), 0) END AS score
  FROM iv
),
per_app AS (SELECT application_id, coalesce(avg(score) > 70 AND count(DISTINCT interview_id) >= 5, false) AS ok
            FROM scored GROUP BY application_id),
per_job AS (SELECT ja.job_id, count(*) AS applications, count(pa.application_id) AS interviewed,
                   count(*) FILTER (WHERE pa.ok) AS selected
            FROM job_application ja LEFT JOIN per_app pa ON pa.application_id = ja.application_id
            WHERE ja.job_id IS NOT NULL GROUP BY ja.job_id)
SELECT jp.job_id, coalesce(applications, 0) AS applications, coalesce(interviewed, 0) AS interviewed,
       coalesce(selected, 0) AS selected
FROM job_position jp LEFT JOIN per_job pj ON pj.job_id = jp.job_id
