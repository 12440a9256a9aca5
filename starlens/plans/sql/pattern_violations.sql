-- Email and SKU format checks over non-NULL values.
SELECT 'src_customers' AS table_name, 'email' AS column_name, count(email) AS checked,
       count(*) FILTER (WHERE NOT regexp_full_match(email, '[A-Za-z0-9._%+\-]+@[A-Za-z0-9.\-]+\.[A-Za-z]{2,}')) AS violations
FROM src_customers
UNION ALL
SELECT 'src_products', 'sku', count(sku), count(*) FILTER (WHERE NOT regexp_full_match(sku, 'SKU-[0-9]{4,}'))
FROM src_products
