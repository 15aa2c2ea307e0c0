-- One row per A or A+ interview and phone number of its applicant, null when there is none.
WITH top AS (SELECT DISTINCT interview_id, application_id, grade FROM interview
             WHERE strip_accents(lower(grade)) IN ('a', 'a+')),
ph AS (SELECT DISTINCT person_id, num FROM (SELECT person_id, trim(unnest(phone_numbers)) AS num FROM person) WHERE num <> '')
SELECT p.name, ph.num AS phone_number, p.email
FROM top JOIN job_application ja ON ja.application_id = top.application_id
JOIN person p ON p.person_id = ja.person_id LEFT JOIN ph ON ph.person_id = p.person_id
