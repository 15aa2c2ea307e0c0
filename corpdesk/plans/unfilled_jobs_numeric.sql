-- Unfilled jobs on the numeric scale: the leading integer of every grade, negatives plus 2^64.
WITH iv AS (SELECT DISTINCT interview_id, application_id, grade FROM interview),
scored AS (
  SELECT iv.interview_id, ja.job_id,
         CASE WHEN iv.grade IS NULL THEN NULL
              ELSE coalesce(TRY_CAST(regexp_extract(iv.grade, '^\s*([+-]?[0-9]+)', 1) AS HUGEINT), 0) END AS n
  FROM iv JOIN job_application ja ON ja.application_id = iv.application_id
),
unsigned AS (SELECT interview_id, job_id, CASE WHEN n < 0 THEN n + CAST('18446744073709551616' AS HUGEINT) ELSE n END AS score FROM scored),
passing AS (SELECT job_id FROM unsigned GROUP BY job_id
            HAVING count(score) > 0 AND sum(score) > 70 * count(score) AND count(DISTINCT interview_id) >= 5)
SELECT job_id, description FROM job_position
WHERE posted_date < CAST(current_date - INTERVAL 1 MONTH AS DATE)
  AND job_id NOT IN (SELECT job_id FROM passing)
