-- The customer dimension as the SQL loader builds it.
SELECT row_number() OVER (ORDER BY id) AS customer_sk, id AS customer_id, first_name, last_name,
       trim(coalesce(first_name, '') || ' ' || coalesce(last_name, ''), ' ') AS full_name,
       email, phone, birthdate, signup_date, country
FROM src_customers
UNION ALL
SELECT 0, NULL, 'Unknown', 'Unknown', 'Unknown', NULL, NULL, NULL, NULL, NULL
