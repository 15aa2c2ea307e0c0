-- Runs of covered days, found by numbering the days themselves.  Open assignments are followed to the year 2100.
WITH el AS (SELECT employee_id, x.department_id AS d, x.start_date AS s, coalesce(x.end_date, DATE '2100-01-01') AS e
            FROM (SELECT employee_id, unnest(departments) AS x FROM employee)
            WHERE x.department_id IS NOT NULL AND x.start_date IS NOT NULL),
both_kinds AS (SELECT * FROM el UNION ALL SELECT employee_id, NULL, s, e FROM el),
days AS (SELECT DISTINCT employee_id, d, unnest(range(s - DATE '1970-01-01', e - DATE '1970-01-01' + 1)) AS day FROM both_kinds),
runs AS (SELECT employee_id, d, day, day - row_number() OVER (PARTITION BY employee_id, d ORDER BY day) AS run FROM days)
SELECT employee_id, d AS department_id, DATE '1970-01-01' + min(day)::INTEGER AS start_date,
       nullif(DATE '1970-01-01' + max(day)::INTEGER, DATE '2100-01-01') AS end_date
FROM runs GROUP BY employee_id, d, run
