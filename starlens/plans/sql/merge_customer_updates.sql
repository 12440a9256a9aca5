-- Customers after the changes: each ends with its latest full image.
SELECT c.* FROM src_customers c WHERE c.id NOT IN (SELECT id FROM customer_updates)
UNION ALL
SELECT id, first_name, last_name, email, phone, birthdate, signup_date, country
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY change_seq DESC) AS rn FROM customer_updates)
WHERE rn = 1
