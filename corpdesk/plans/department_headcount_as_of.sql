-- Employees assigned to each department on 2020-01-01.
WITH el AS (SELECT employee_id, x.department_id AS department_id, x.start_date AS s, x.end_date AS e
            FROM (SELECT employee_id, unnest(departments) AS x FROM employee)),
pairs AS (SELECT employee_id, department_id, min(s) AS start_date,
                 CASE WHEN count(*) FILTER (WHERE e IS NULL) > 0 THEN NULL ELSE max(e) END AS end_date
          FROM el WHERE department_id IS NOT NULL GROUP BY employee_id, department_id),
act AS (SELECT department_id, count(DISTINCT employee_id) AS n FROM pairs
        WHERE start_date IS NOT NULL AND start_date <= DATE '2020-01-01'
          AND (end_date IS NULL OR end_date >= DATE '2020-01-01') GROUP BY department_id)
SELECT d.department_id, coalesce(act.n, 0) AS headcount FROM department d LEFT JOIN act ON act.department_id = d.department_id
