-- Distinct (interview, panel member) pairs.
SELECT DISTINCT interview_id, employee_id FROM (SELECT interview_id, unnest(panel) AS employee_id FROM interview)
WHERE employee_id IS NOT NULL
