-- Interviews graded A or A+ (case and accents ignored) per existing application.
SELECT application_id, count(*) AS passed_rounds
FROM (SELECT DISTINCT interview_id, application_id, grade FROM interview)
WHERE strip_accents(lower(grade)) IN ('a', 'a+')
  AND application_id IN (SELECT application_id FROM job_application)
GROUP BY application_id
