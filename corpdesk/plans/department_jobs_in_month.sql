-- Jobs posted in January 2011 by departments named 'Marketing'.
SELECT job_id, description FROM job_position
WHERE posted_date >= DATE '2011-01-01' AND posted_date < DATE '2011-02-01'
  AND department_id IN (SELECT department_id FROM department WHERE strip_accents(lower(name)) = 'marketing')
