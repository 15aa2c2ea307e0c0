-- The default ad-hoc query: postings and first posting date per department.
SELECT d.name AS department_name, count(j.job_id) AS postings, min(j.posted_date) AS first_posted
FROM department d LEFT JOIN job_position j ON j.department_id = d.department_id
GROUP BY d.department_id, d.name
