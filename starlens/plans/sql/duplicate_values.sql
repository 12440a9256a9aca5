-- Repeated non-NULL values of the columns meant to be unique.
SELECT 'src_customers' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS value, count(*) AS occurrences FROM src_customers GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'src_customers', 'email', email, count(*) FROM src_customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL SELECT 'src_products', 'id', CAST(id AS VARCHAR), count(*) FROM src_products GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'src_products', 'sku', sku, count(*) FROM src_products WHERE sku IS NOT NULL GROUP BY sku HAVING count(*) > 1
UNION ALL SELECT 'src_orders', 'id', CAST(id AS VARCHAR), count(*) FROM src_orders GROUP BY id HAVING count(*) > 1
