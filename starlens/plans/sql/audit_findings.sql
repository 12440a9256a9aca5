-- The seven-step source audit as graded findings, as of 2026-04-30.
SELECT CAST(step AS INTEGER) AS step, table_name, column_name, check_name, severity, CAST(affected AS BIGINT) AS affected
FROM (
    SELECT 1 AS step, 'src_customers' AS table_name, CAST(NULL AS VARCHAR) AS column_name, 'rows' AS check_name,
           'INFO' AS severity, (SELECT count(*) FROM src_customers) AS affected
    UNION ALL SELECT 1, 'src_products', NULL, 'rows', 'INFO', (SELECT count(*) FROM src_products)
    UNION ALL SELECT 1, 'src_orders', NULL, 'rows', 'INFO', (SELECT count(*) FROM src_orders)
    UNION ALL
    SELECT 2, 'src_customers', column_name, 'nulls', 'WARNING', n FROM (UNPIVOT (
        SELECT count(*) FILTER (WHERE id IS NULL) AS id, count(*) FILTER (WHERE first_name IS NULL) AS first_name,
               count(*) FILTER (WHERE last_name IS NULL) AS last_name, count(*) FILTER (WHERE email IS NULL) AS email,
               count(*) FILTER (WHERE phone IS NULL) AS phone, count(*) FILTER (WHERE birthdate IS NULL) AS birthdate,
               count(*) FILTER (WHERE signup_date IS NULL) AS signup_date, count(*) FILTER (WHERE country IS NULL) AS country
        FROM src_customers) ON COLUMNS(*) INTO NAME column_name VALUE n) WHERE n > 0
    UNION ALL
    SELECT 2, 'src_products', column_name, 'nulls', 'WARNING', n FROM (UNPIVOT (
        SELECT count(*) FILTER (WHERE id IS NULL) AS id, count(*) FILTER (WHERE sku IS NULL) AS sku,
               count(*) FILTER (WHERE name IS NULL) AS name, count(*) FILTER (WHERE category IS NULL) AS category,
               count(*) FILTER (WHERE price IS NULL) AS price, count(*) FILTER (WHERE stock IS NULL) AS stock,
               count(*) FILTER (WHERE created_at IS NULL) AS created_at
        FROM src_products) ON COLUMNS(*) INTO NAME column_name VALUE n) WHERE n > 0
    UNION ALL
    SELECT 2, 'src_orders', column_name, 'nulls', 'WARNING', n FROM (UNPIVOT (
        SELECT count(*) FILTER (WHERE id IS NULL) AS id, count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
               count(*) FILTER (WHERE product_id IS NULL) AS product_id, count(*) FILTER (WHERE quantity IS NULL) AS quantity,
               count(*) FILTER (WHERE unit_price IS NULL) AS unit_price, count(*) FILTER (WHERE ordered_at IS NULL) AS ordered_at
        FROM src_orders) ON COLUMNS(*) INTO NAME column_name VALUE n) WHERE n > 0
    UNION ALL
    SELECT 3, table_name, column_name, 'duplicates', 'ERROR', n FROM (
        SELECT 'src_customers' AS table_name, 'id' AS column_name, (SELECT count(*) FROM (SELECT id FROM src_customers GROUP BY id HAVING count(*) > 1)) AS n
        UNION ALL SELECT 'src_customers', 'email', (SELECT count(*) FROM (SELECT email FROM src_customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1))
        UNION ALL SELECT 'src_products', 'id', (SELECT count(*) FROM (SELECT id FROM src_products GROUP BY id HAVING count(*) > 1))
        UNION ALL SELECT 'src_products', 'sku', (SELECT count(*) FROM (SELECT sku FROM src_products WHERE sku IS NOT NULL GROUP BY sku HAVING count(*) > 1))
        UNION ALL SELECT 'src_orders', 'id', (SELECT count(*) FROM (SELECT id FROM src_orders GROUP BY id HAVING count(*) > 1))
    ) WHERE n > 0
    UNION ALL
    SELECT 4, table_name, column_name, 'range:' || rule, 'ERROR', n FROM (VALUES
        ('src_customers', 'birthdate', 'too_old', (SELECT count(*) FROM src_customers WHERE birthdate < DATE '1900-01-01')),
        ('src_customers', 'birthdate', 'future', (SELECT count(*) FROM src_customers WHERE birthdate > DATE '2026-04-30')),
        ('src_customers', 'signup_date', 'future', (SELECT count(*) FROM src_customers WHERE signup_date > DATE '2026-04-30')),
        ('src_products', 'price', 'negative', (SELECT count(*) FROM src_products WHERE price < 0)),
        ('src_products', 'stock', 'negative', (SELECT count(*) FROM src_products WHERE stock < 0)),
        ('src_orders', 'quantity', 'negative', (SELECT count(*) FROM src_orders WHERE quantity < 0)),
        ('src_orders', 'unit_price', 'negative', (SELECT count(*) FROM src_orders WHERE unit_price < 0)),
        ('src_orders', 'ordered_at', 'future', (SELECT count(*) FROM src_orders WHERE CAST(ordered_at AS DATE) > DATE '2026-04-30'))
    ) r(table_name, column_name, rule, n) WHERE n > 0
    UNION ALL
    SELECT 5, table_name, column_name, 'outliers', 'INFO',
           (SELECT count(*) FROM (SELECT CAST(price AS DOUBLE) AS x FROM src_products WHERE q.column_name = 'price'
                                  UNION ALL SELECT CAST(quantity AS DOUBLE) FROM src_orders WHERE q.column_name = 'quantity'
                                  UNION ALL SELECT CAST(unit_price AS DOUBLE) FROM src_orders WHERE q.column_name = 'unit_price') v
            WHERE v.x < q.q1 - 1.5 * (q.q3 - q.q1) OR v.x > q.q3 + 1.5 * (q.q3 - q.q1))
    FROM (
        SELECT 'src_products' AS table_name, 'price' AS column_name,
               quantile_cont(CAST(price AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(price AS DOUBLE), 0.75) AS q3 FROM src_products
        UNION ALL SELECT 'src_orders', 'quantity', quantile_cont(CAST(quantity AS DOUBLE), 0.25), quantile_cont(CAST(quantity AS DOUBLE), 0.75) FROM src_orders
        UNION ALL SELECT 'src_orders', 'unit_price', quantile_cont(CAST(unit_price AS DOUBLE), 0.25), quantile_cont(CAST(unit_price AS DOUBLE), 0.75) FROM src_orders
    ) q
    UNION ALL
    SELECT 6, table_name, column_name, 'pattern', 'ERROR', n FROM (
        SELECT 'src_customers' AS table_name, 'email' AS column_name,
               count(*) FILTER (WHERE NOT regexp_full_match(email, '[A-Za-z0-9._%+\-]+@[A-Za-z0-9.\-]+\.[A-Za-z]{2,}')) AS n FROM src_customers
        UNION ALL SELECT 'src_products', 'sku', count(*) FILTER (WHERE NOT regexp_full_match(sku, 'SKU-[0-9]{4,}')) FROM src_products
    ) WHERE n > 0
    UNION ALL
    SELECT 6, 'src_customers', 'phone', 'phone digits', 'WARNING', n FROM (
        SELECT count(*) AS n FROM src_customers
        WHERE phone IS NOT NULL AND length(regexp_replace(phone, '[^0-9]', '', 'g')) NOT BETWEEN 8 AND 15) WHERE n > 0
    UNION ALL
    SELECT 7, 'src_orders', column_name, 'orphans', 'ERROR', n FROM (
        SELECT 'customer_id' AS column_name, count(*) AS n FROM src_orders o
        WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM src_customers c WHERE c.id = o.customer_id)
        UNION ALL
        SELECT 'product_id', count(*) FROM src_orders o
        WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM src_products p WHERE p.id = o.product_id)
    ) WHERE n > 0
    UNION ALL
    SELECT 7, 'src_orders', 'unit_price', 'price divergence', 'ERROR', (
        SELECT count(*) FROM src_orders o JOIN src_products p ON p.id = o.product_id
        WHERE o.unit_price IS NOT NULL AND p.price IS NOT NULL AND abs(o.unit_price - p.price) > 1)
)
