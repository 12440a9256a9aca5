-- One record per person (customers linked through email or phone), with all their orders.
WITH RECURSIVE keys AS (
    SELECT id, 'e' || lower(regexp_replace(email, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS k FROM src_customers
    UNION ALL
    SELECT id, 'p' || regexp_replace(phone, '[^0-9]', '', 'g') FROM src_customers
    WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 8
), links AS (
    SELECT DISTINCT a.id AS a, b.id AS b FROM keys a JOIN keys b USING (k) WHERE k <> 'e'
), reach AS (
    SELECT id AS a, id AS b FROM src_customers
    UNION
    SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b
), persons AS (
    SELECT a AS id, min(b) AS person_id FROM reach GROUP BY a
), filled AS (
    SELECT p.person_id, c.id, c.first_name, c.last_name, c.email, c.phone, c.country FROM src_customers c JOIN persons p USING (id)
), bought AS (
    SELECT p.person_id, count(*) AS lines, coalesce(sum(quantity * unit_price) FILTER (WHERE quantity * unit_price > 0), 0) AS spent
    FROM src_orders o JOIN persons p ON p.id = o.customer_id GROUP BY p.person_id
)
SELECT f.person_id, count(*) AS records,
       arg_min(first_name, id) FILTER (WHERE regexp_matches(first_name, '[^\s\x{0B}\x{85}\p{Z}]')) AS first_name,
       arg_min(last_name, id) FILTER (WHERE regexp_matches(last_name, '[^\s\x{0B}\x{85}\p{Z}]')) AS last_name,
       arg_min(email, id) FILTER (WHERE regexp_matches(email, '[^\s\x{0B}\x{85}\p{Z}]')) AS email,
       arg_min(phone, id) FILTER (WHERE regexp_matches(phone, '[^\s\x{0B}\x{85}\p{Z}]')) AS phone,
       arg_min(country, id) FILTER (WHERE regexp_matches(country, '[^\s\x{0B}\x{85}\p{Z}]')) AS country,
       coalesce(any_value(b.lines), 0) AS lines, CAST(coalesce(any_value(b.spent), 0) AS DECIMAL(38, 2)) AS total_spent
FROM filled f LEFT JOIN bought b USING (person_id)
GROUP BY f.person_id
