-- Days from posting to each application's first interview.
WITH first AS (SELECT application_id, min(date_time) AS first_interview FROM interview
               WHERE date_time IS NOT NULL GROUP BY application_id)
SELECT ja.application_id, ja.job_id, f.first_interview,
       CAST(CAST(f.first_interview AS DATE) - jp.posted_date AS INTEGER) AS days
FROM job_application ja JOIN job_position jp ON jp.job_id = ja.job_id
JOIN first f ON f.application_id = ja.application_id
WHERE jp.posted_date IS NOT NULL
