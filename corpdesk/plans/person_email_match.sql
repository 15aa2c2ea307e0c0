-- Persons whose trimmed, lower-cased email is shared with another person.
WITH k AS (SELECT person_id, lower(trim(email)) AS email_key FROM person),
g AS (SELECT email_key, count(*) AS group_size FROM k WHERE email_key IS NOT NULL AND email_key <> ''
      GROUP BY email_key HAVING count(*) >= 2)
SELECT k.email_key, k.person_id, g.group_size FROM k JOIN g ON g.email_key = k.email_key
