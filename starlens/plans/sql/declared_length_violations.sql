-- Source values longer than their declared varchar length.
SELECT * FROM (
    SELECT 'src_customers' AS table_name, id, 'first_name' AS column_name, CAST(length(first_name) AS INTEGER) AS value_length, 50 AS max_length FROM src_customers
    UNION ALL SELECT 'src_customers', id, 'last_name', length(last_name), 50 FROM src_customers
    UNION ALL SELECT 'src_customers', id, 'email', length(email), 100 FROM src_customers
    UNION ALL SELECT 'src_customers', id, 'phone', length(phone), 30 FROM src_customers
    UNION ALL SELECT 'src_customers', id, 'country', length(country), 50 FROM src_customers
    UNION ALL SELECT 'src_products', id, 'sku', length(sku), 20 FROM src_products
    UNION ALL SELECT 'src_products', id, 'name', length(name), 100 FROM src_products
    UNION ALL SELECT 'src_products', id, 'category', length(category), 50 FROM src_products
) WHERE value_length > max_length
