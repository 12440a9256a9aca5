-- The customer dimension after the changes: existing keys kept, new customers keyed after the largest key.
SELECT coalesce(d.customer_sk, (SELECT max(customer_sk) FROM dim_customer)
                + row_number() OVER (PARTITION BY d.customer_sk IS NULL ORDER BY m.id)) AS customer_sk,
       m.id AS customer_id, m.first_name, m.last_name,
       nullif(concat_ws(' ',
           nullif(regexp_replace(m.first_name, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), ''),
           nullif(regexp_replace(m.last_name, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '')), '') AS full_name,
       m.email, m.phone, m.birthdate, m.signup_date, m.country
FROM (
    SELECT c.* FROM src_customers c WHERE c.id NOT IN (SELECT id FROM customer_updates)
    UNION ALL
    SELECT id, first_name, last_name, email, phone, birthdate, signup_date, country
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY change_seq DESC) AS rn FROM customer_updates)
    WHERE rn = 1
) m
LEFT JOIN dim_customer d ON d.customer_id = m.id
UNION ALL
SELECT * FROM dim_customer WHERE customer_sk = 0
