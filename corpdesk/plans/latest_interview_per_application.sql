-- The latest interview per application; null times lowest, ties to the largest id.
SELECT application_id, interview_id, grade, date_time FROM (
  SELECT *, row_number() OVER (PARTITION BY application_id
                               ORDER BY date_time DESC NULLS LAST, interview_id DESC) AS rn
  FROM (SELECT DISTINCT interview_id, application_id, grade, date_time FROM interview)
  WHERE application_id IS NOT NULL)
WHERE rn = 1
