-- The one job position with this key.
SELECT * FROM job_position WHERE job_id = 300000
