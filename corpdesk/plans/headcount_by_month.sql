-- Employees assigned to each department on the first day of each month, over the department's months.
WITH el AS (SELECT employee_id, x.department_id AS department_id, x.start_date AS s, x.end_date AS e
            FROM (SELECT employee_id, unnest(departments) AS x FROM employee)),
pairs AS (SELECT employee_id, department_id, min(s) AS start_date,
                 CASE WHEN count(*) FILTER (WHERE e IS NULL) > 0 THEN NULL ELSE max(e) END AS end_date
          FROM el WHERE department_id IS NOT NULL GROUP BY employee_id, department_id),
p AS (SELECT * FROM pairs WHERE start_date IS NOT NULL),
spans AS (SELECT department_id,
                 CASE WHEN day(start_date) = 1 THEN start_date ELSE CAST(date_trunc('month', start_date) + INTERVAL 1 MONTH AS DATE) END AS f1,
                 CAST(date_trunc('month', end_date) + INTERVAL 1 MONTH AS DATE) AS f2
          FROM p),
first AS (SELECT department_id, min(f1) AS f1, min(f2) AS f2 FROM spans WHERE f2 IS NULL OR f2 > f1 GROUP BY department_id),
last AS (SELECT CAST(date_trunc('month', greatest(max(start_date), max(end_date))) AS DATE) AS l FROM p),
grid AS (SELECT department_id, CAST(m AS DATE) AS month
         FROM first, last, generate_series(CAST(least(f1, coalesce(f2, f1)) AS TIMESTAMP), CAST(l AS TIMESTAMP), INTERVAL 1 MONTH) AS g(m))
SELECT g.department_id, g.month,
       (SELECT count(*) FROM p WHERE p.department_id = g.department_id AND p.start_date <= g.month
                                 AND (p.end_date IS NULL OR p.end_date >= g.month)) AS headcount
FROM grid g
