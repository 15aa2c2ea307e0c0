-- Text values longer than their declared length in characters.
SELECT DISTINCT * FROM (
SELECT 'person' AS table_name, 'domain' AS rule, 'person.name' AS column_name, CAST(person_id AS VARCHAR) AS row_key, name AS value FROM person WHERE length(name) > 100
UNION ALL SELECT 'person' AS table_name, 'domain' AS rule, 'person.firstname' AS column_name, CAST(person_id AS VARCHAR) AS row_key, firstname AS value FROM person WHERE length(firstname) > 50
UNION ALL SELECT 'person' AS table_name, 'domain' AS rule, 'person.lastname' AS column_name, CAST(person_id AS VARCHAR) AS row_key, lastname AS value FROM person WHERE length(lastname) > 50
UNION ALL SELECT 'person' AS table_name, 'domain' AS rule, 'person.gender' AS column_name, CAST(person_id AS VARCHAR) AS row_key, gender AS value FROM person WHERE length(gender) > 10
UNION ALL SELECT 'person' AS table_name, 'domain' AS rule, 'person.address1' AS column_name, CAST(person_id AS VARCHAR) AS row_key, address1 AS value FROM person WHERE length(address1) > 255
UNION ALL SELECT 'person' AS table_name, 'domain' AS rule, 'person.address2' AS column_name, CAST(person_id AS VARCHAR) AS row_key, address2 AS value FROM person WHERE length(address2) > 255
UNION ALL SELECT 'person' AS table_name, 'domain' AS rule, 'person.city' AS column_name, CAST(person_id AS VARCHAR) AS row_key, city AS value FROM person WHERE length(city) > 100
UNION ALL SELECT 'person' AS table_name, 'domain' AS rule, 'person.state' AS column_name, CAST(person_id AS VARCHAR) AS row_key, state AS value FROM person WHERE length(state) > 100
UNION ALL SELECT 'person' AS table_name, 'domain' AS rule, 'person.zipcode' AS column_name, CAST(person_id AS VARCHAR) AS row_key, zipcode AS value FROM person WHERE length(zipcode) > 20
UNION ALL SELECT 'person' AS table_name, 'domain' AS rule, 'person.email' AS column_name, CAST(person_id AS VARCHAR) AS row_key, email AS value FROM person WHERE length(email) > 100
UNION ALL SELECT 'interview' AS table_name, 'domain' AS rule, 'interview.grade' AS column_name, CAST(interview_id AS VARCHAR) AS row_key, grade AS value FROM interview WHERE length(grade) > 5
UNION ALL SELECT 'department' AS table_name, 'domain' AS rule, 'department.name' AS column_name, CAST(department_id AS VARCHAR) AS row_key, name AS value FROM department WHERE length(name) > 100
UNION ALL SELECT 'marketing_site' AS table_name, 'domain' AS rule, 'marketing_site.name' AS column_name, CAST(site_id AS VARCHAR) AS row_key, name AS value FROM marketing_site WHERE length(name) > 100
UNION ALL SELECT 'marketing_site' AS table_name, 'domain' AS rule, 'marketing_site.location' AS column_name, CAST(site_id AS VARCHAR) AS row_key, location AS value FROM marketing_site WHERE length(location) > 255
UNION ALL SELECT 'product' AS table_name, 'domain' AS rule, 'product.product_type' AS column_name, CAST(product_id AS VARCHAR) AS row_key, product_type AS value FROM product WHERE length(product_type) > 50
UNION ALL SELECT 'product' AS table_name, 'domain' AS rule, 'product.size' AS column_name, CAST(product_id AS VARCHAR) AS row_key, size AS value FROM product WHERE length(size) > 10
UNION ALL SELECT 'product' AS table_name, 'domain' AS rule, 'product.style' AS column_name, CAST(product_id AS VARCHAR) AS row_key, style AS value FROM product WHERE length(style) > 50
UNION ALL SELECT 'component' AS table_name, 'domain' AS rule, 'component.part_type' AS column_name, CAST(part_id AS VARCHAR) AS row_key, part_type AS value FROM component WHERE length(part_type) > 50
UNION ALL SELECT 'phone', 'domain', 'phone.phone_number', CAST(person_id AS VARCHAR) || ',' || trim(x), x FROM (SELECT person_id, unnest(phone_numbers) AS x FROM person) WHERE length(x) > 20
UNION ALL SELECT 'vendor', 'domain', 'vendor.vendor_name', CAST(x.vendor_id AS VARCHAR), x.vendor_name FROM (SELECT unnest(vendors) AS x FROM component) WHERE length(x.vendor_name) > 100
)
