-- Shares of grades that the fine, coarse and numeric scale cannot read, per interviewer and month.
WITH g AS (SELECT DISTINCT interview_id, grade, date_time, panel FROM interview WHERE grade IS NOT NULL),
seats AS (SELECT DISTINCT interview_id, lower(strip_accents(grade)) AS letter, regexp_matches(grade, '^\s*[+-]?[0-9]') AS number,
                 date_trunc('month', date_time)::DATE AS month, employee_id
          FROM (SELECT *, unnest(panel) AS employee_id FROM g) WHERE employee_id IS NOT NULL)
SELECT employee_id, month, count(*) AS grades,
       avg((NOT number AND letter NOT IN ('a+', 'a', 'b+', 'b', 'c+', 'c', 'd'))::INTEGER) AS fine_junk,
       avg((letter NOT IN ('a+', 'a', 'b', 'c'))::INTEGER) AS coarse_junk, avg((NOT number)::INTEGER) AS numeric_junk
FROM seats GROUP BY employee_id, month
