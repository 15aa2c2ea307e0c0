-- Declared type, key flag, position and null count of each person column.
SELECT 'person_id' AS column_name, 'bigint' AS data_type, true AS is_key, 1 AS ordinal, count(*) FILTER (WHERE person_id IS NULL) AS null_count FROM person
UNION ALL SELECT 'name', 'string', false, 2, count(*) FILTER (WHERE name IS NULL) FROM person
UNION ALL SELECT 'firstname', 'string', false, 3, count(*) FILTER (WHERE firstname IS NULL) FROM person
UNION ALL SELECT 'lastname', 'string', false, 4, count(*) FILTER (WHERE lastname IS NULL) FROM person
UNION ALL SELECT 'age', 'int', false, 5, count(*) FILTER (WHERE age IS NULL) FROM person
UNION ALL SELECT 'gender', 'string', false, 6, count(*) FILTER (WHERE gender IS NULL) FROM person
UNION ALL SELECT 'address1', 'string', false, 7, count(*) FILTER (WHERE address1 IS NULL) FROM person
UNION ALL SELECT 'address2', 'string', false, 8, count(*) FILTER (WHERE address2 IS NULL) FROM person
UNION ALL SELECT 'city', 'string', false, 9, count(*) FILTER (WHERE city IS NULL) FROM person
UNION ALL SELECT 'state', 'string', false, 10, count(*) FILTER (WHERE state IS NULL) FROM person
UNION ALL SELECT 'zipcode', 'string', false, 11, count(*) FILTER (WHERE zipcode IS NULL) FROM person
UNION ALL SELECT 'email', 'string', false, 12, count(*) FILTER (WHERE email IS NULL) FROM person
UNION ALL SELECT 'phone_numbers', 'array<string>', false, 13, count(*) FILTER (WHERE phone_numbers IS NULL) FROM person
