-- NULL count and rate of every column of the three source tables.
SELECT table_name, column_name, null_count, row_count, CAST(null_count AS DOUBLE) / nullif(row_count, 0) AS null_rate
FROM (
    SELECT 'src_customers' AS table_name, c.column_name,
           CASE c.column_name
               WHEN 'id' THEN (SELECT count(*) FILTER (WHERE id IS NULL) FROM src_customers)
               WHEN 'first_name' THEN (SELECT count(*) FILTER (WHERE first_name IS NULL) FROM src_customers)
               WHEN 'last_name' THEN (SELECT count(*) FILTER (WHERE last_name IS NULL) FROM src_customers)
               WHEN 'email' THEN (SELECT count(*) FILTER (WHERE email IS NULL) FROM src_customers)
               WHEN 'phone' THEN (SELECT count(*) FILTER (WHERE phone IS NULL) FROM src_customers)
               WHEN 'birthdate' THEN (SELECT count(*) FILTER (WHERE birthdate IS NULL) FROM src_customers)
               WHEN 'signup_date' THEN (SELECT count(*) FILTER (WHERE signup_date IS NULL) FROM src_customers)
               ELSE (SELECT count(*) FILTER (WHERE country IS NULL) FROM src_customers) END AS null_count,
           (SELECT count(*) FROM src_customers) AS row_count
    FROM information_schema.columns c WHERE c.table_name = 'src_customers'
    UNION ALL
    SELECT 'src_products', c.column_name,
           CASE c.column_name
               WHEN 'id' THEN (SELECT count(*) FILTER (WHERE id IS NULL) FROM src_products)
               WHEN 'sku' THEN (SELECT count(*) FILTER (WHERE sku IS NULL) FROM src_products)
               WHEN 'name' THEN (SELECT count(*) FILTER (WHERE name IS NULL) FROM src_products)
               WHEN 'category' THEN (SELECT count(*) FILTER (WHERE category IS NULL) FROM src_products)
               WHEN 'price' THEN (SELECT count(*) FILTER (WHERE price IS NULL) FROM src_products)
               WHEN 'stock' THEN (SELECT count(*) FILTER (WHERE stock IS NULL) FROM src_products)
               ELSE (SELECT count(*) FILTER (WHERE created_at IS NULL) FROM src_products) END,
           (SELECT count(*) FROM src_products)
    FROM information_schema.columns c WHERE c.table_name = 'src_products'
    UNION ALL
    SELECT 'src_orders', c.column_name,
           CASE c.column_name
               WHEN 'id' THEN (SELECT count(*) FILTER (WHERE id IS NULL) FROM src_orders)
               WHEN 'customer_id' THEN (SELECT count(*) FILTER (WHERE customer_id IS NULL) FROM src_orders)
               WHEN 'product_id' THEN (SELECT count(*) FILTER (WHERE product_id IS NULL) FROM src_orders)
               WHEN 'quantity' THEN (SELECT count(*) FILTER (WHERE quantity IS NULL) FROM src_orders)
               WHEN 'unit_price' THEN (SELECT count(*) FILTER (WHERE unit_price IS NULL) FROM src_orders)
               ELSE (SELECT count(*) FILTER (WHERE ordered_at IS NULL) FROM src_orders) END,
           (SELECT count(*) FROM src_orders)
    FROM information_schema.columns c WHERE c.table_name = 'src_orders'
)
