-- Every distinct interview's grade on the fine, coarse and numeric scales.
WITH iv AS (SELECT DISTINCT interview_id, grade FROM interview),
n AS (SELECT interview_id, grade,
             CASE WHEN grade IS NULL THEN NULL
                  ELSE coalesce(TRY_CAST(regexp_extract(grade, '^\s*([+-]?[0-9]+)', 1) AS BIGINT), 0) END AS lead,
             strip_accents(lower(grade)) AS g
      FROM iv)
SELECT interview_id, grade,
       CASE WHEN grade IS NULL THEN NULL WHEN g = 'a+' THEN 95 WHEN g = 'a' THEN 90 WHEN g = 'b+' THEN 85
            WHEN g = 'b' THEN 80 WHEN g = 'c+' THEN 75 WHEN g = 'c' THEN 70 WHEN g = 'd' THEN 60 ELSE lead END AS fine_score,
       CASE WHEN g = 'a+' THEN 95 WHEN g = 'a' THEN 90 WHEN g = 'b' THEN 80 WHEN g = 'c' THEN 70 ELSE 0 END AS coarse_score,
       CAST(CASE WHEN lead < 0 THEN CAST(lead AS HUGEINT) + CAST('18446744073709551616' AS HUGEINT) ELSE lead END
            AS DECIMAL(20, 0)) AS numeric_score
FROM n
