-- Distinct (person, trimmed non-empty phone number) pairs.
SELECT DISTINCT person_id, phone_number FROM (
  SELECT person_id, trim(unnest(phone_numbers)) AS phone_number FROM person)
WHERE phone_number IS NOT NULL AND phone_number <> ''
