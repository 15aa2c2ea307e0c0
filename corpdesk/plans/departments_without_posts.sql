-- Departments with no posting between 2011-01-01 and 2011-02-28 inclusive.
SELECT department_id, name AS department_name FROM department
WHERE department_id NOT IN (SELECT department_id FROM job_position
                            WHERE posted_date BETWEEN DATE '2011-01-01' AND DATE '2011-02-28' AND department_id IS NOT NULL)
