-- Interviewers of applicant 'Hellen Cole' for job 11111, one row per interview sat.
WITH iv AS (SELECT DISTINCT ON (interview_id) interview_id, application_id, panel FROM interview),
apps AS (SELECT application_id, person_id FROM job_application
         WHERE job_id = 11111 AND job_id IN (SELECT job_id FROM job_position)),
target AS (SELECT person_id FROM person WHERE strip_accents(lower(name)) = strip_accents(lower('Hellen Cole'))),
sat AS (SELECT DISTINCT interview_id, employee_id FROM (
          SELECT iv.interview_id, unnest(iv.panel) AS employee_id
          FROM iv JOIN apps ON apps.application_id = iv.application_id
          WHERE apps.person_id IN (SELECT person_id FROM target))
        WHERE employee_id IS NOT NULL)
SELECT s.employee_id, p.name AS interviewer_name
FROM sat s JOIN employee e ON e.employee_id = s.employee_id JOIN person p ON p.person_id = e.person_id
