-- Distinct interviews per panel member and month.
SELECT employee_id, month, count(*) AS interviews FROM (
  SELECT DISTINCT interview_id, employee_id, month FROM (
    SELECT interview_id, CAST(date_trunc('month', date_time) AS DATE) AS month, unnest(panel) AS employee_id
    FROM interview WHERE date_time IS NOT NULL)
  WHERE employee_id IS NOT NULL)
GROUP BY employee_id, month
