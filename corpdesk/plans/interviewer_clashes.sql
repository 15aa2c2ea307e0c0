-- Pairs of interviews of one interviewer that lie less than an hour apart.
WITH seats AS (SELECT DISTINCT interview_id, date_time, employee_id
               FROM (SELECT DISTINCT interview_id, date_time, unnest(panel) AS employee_id FROM interview)
               WHERE employee_id IS NOT NULL AND date_time IS NOT NULL)
SELECT x.employee_id, x.interview_id AS interview_a, y.interview_id AS interview_b,
       abs(epoch_us(y.date_time) - epoch_us(x.date_time)) // 1000000 AS seconds
FROM seats AS x JOIN seats AS y ON x.employee_id = y.employee_id AND x.interview_id < y.interview_id
WHERE abs(epoch_us(y.date_time) - epoch_us(x.date_time)) < 3600000000
