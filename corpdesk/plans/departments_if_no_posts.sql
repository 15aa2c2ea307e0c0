-- Every department when nothing was posted between 2011-01-01 and 2011-02-01, otherwise none.
SELECT department_id, name FROM department
WHERE NOT EXISTS (SELECT 1 FROM job_position WHERE posted_date BETWEEN DATE '2011-01-01' AND DATE '2011-02-01')
