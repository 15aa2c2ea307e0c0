-- Share of jobs still open after each number of days, by the product of each duration's chance to stay open.
WITH iv AS (SELECT DISTINCT interview_id, application_id, grade, date_time::DATE AS day FROM interview
            WHERE application_id IS NOT NULL AND date_time::DATE <= DATE '2025-12-31'),
scored AS (SELECT *, CASE lower(strip_accents(grade)) WHEN 'a+' THEN 95 WHEN 'a' THEN 90 WHEN 'b+' THEN 85 WHEN 'b' THEN 80
                     WHEN 'c+' THEN 75 WHEN 'c' THEN 70 WHEN 'd' THEN 60 ELSE
                     CASE WHEN grade IS NULL THEN NULL ELSE coalesce(try_cast(regexp_extract(grade, '^\s*([+-]?[0-9]+)', 1) AS BIGINT), 0) END END AS score
           FROM iv),
so_far AS (SELECT a.application_id, a.day, count(*) AS n, avg(b.score) AS mean
           FROM (SELECT DISTINCT application_id, day FROM scored) AS a
           JOIN scored AS b ON b.application_id = a.application_id AND b.day <= a.day GROUP BY ALL),
filled AS (SELECT job_id, min(day) AS day FROM so_far JOIN job_application USING (application_id) WHERE n >= 5 AND mean > 70 GROUP BY job_id),
jobs AS (SELECT greatest(coalesce(f.day, DATE '2025-12-31') - posted_date, 0) AS days, f.day IS NOT NULL AS done
         FROM job_position AS j LEFT JOIN filled AS f ON f.job_id = j.job_id WHERE posted_date <= DATE '2025-12-31'),
steps AS (SELECT d.days, (SELECT count(*) FROM jobs AS j WHERE j.days >= d.days) AS at_risk, count(*) AS filled
          FROM jobs AS d WHERE done GROUP BY d.days)
SELECT days::INTEGER AS days, at_risk, filled,
       (SELECT product(1 - p.filled::DOUBLE / p.at_risk) FROM steps AS p WHERE p.days <= s.days) AS open_share
FROM steps AS s
