-- One row per employee and department with the earliest start and the latest end, open when any end is null.
WITH el AS (SELECT employee_id, x.department_id AS department_id, x.start_date AS s, x.end_date AS e
            FROM (SELECT employee_id, unnest(departments) AS x FROM employee))
SELECT employee_id, department_id, min(s) AS start_date,
       CASE WHEN count(*) FILTER (WHERE e IS NULL) > 0 THEN NULL ELSE max(e) END AS end_date
FROM el WHERE department_id IS NOT NULL GROUP BY employee_id, department_id
