-- Every stored row of job_position.
SELECT job_id, description, posted_date, department_id FROM job_position
