-- Customers whose phone has fewer than 8 or more than 15 ASCII digits.
SELECT id, phone, CAST(length(regexp_replace(phone, '[^0-9]', '', 'g')) AS INTEGER) AS digits
FROM src_customers
WHERE phone IS NOT NULL AND length(regexp_replace(phone, '[^0-9]', '', 'g')) NOT BETWEEN 8 AND 15
