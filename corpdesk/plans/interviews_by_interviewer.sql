-- Interviews for job 11111 sat by interviewers named 'Hellen Cole', one row per interview.
WITH iv AS (SELECT DISTINCT ON (interview_id) interview_id, application_id, panel FROM interview),
apps AS (SELECT application_id FROM job_application WHERE job_id = 11111 AND job_id IN (SELECT job_id FROM job_position)),
sat AS (SELECT DISTINCT interview_id, employee_id FROM (
          SELECT iv.interview_id, unnest(iv.panel) AS employee_id
          FROM iv JOIN apps ON apps.application_id = iv.application_id)
        WHERE employee_id IS NOT NULL)
SELECT s.employee_id, p.name
FROM sat s JOIN employee e ON e.employee_id = s.employee_id JOIN person p ON p.person_id = e.person_id
WHERE strip_accents(lower(p.name)) = strip_accents(lower('Hellen Cole'))
