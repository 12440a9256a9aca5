-- The 24 checks in declared order with PASS or FAIL.
SELECT rule_order, table_name, check_name, severity, affected, CASE WHEN affected = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (
    SELECT * FROM (VALUES
        (1, 'dim_customer', 'NULL email', 'WARNING', (SELECT count(*) FROM dim_customer WHERE customer_sk <> 0 AND email IS NULL)),
        (2, 'dim_customer', 'Bad email format', 'ERROR', (SELECT count(*) FROM dim_customer WHERE customer_sk <> 0 AND email IS NOT NULL
            AND NOT regexp_full_match(email, '[A-Za-z0-9._%+\-]+@[A-Za-z0-9.\-]+\.[A-Za-z]{2,}'))),
        (3, 'dim_customer', 'Duplicate emails', 'ERROR', (SELECT count(*) FROM (SELECT email FROM dim_customer WHERE customer_sk <> 0 AND email IS NOT NULL GROUP BY email HAVING count(*) > 1))),
        (4, 'dim_customer', 'Future birthdate', 'ERROR', (SELECT count(*) FROM dim_customer WHERE customer_sk <> 0 AND birthdate > DATE '2026-04-30')),
        (5, 'dim_customer', 'Birthdate before 1900', 'ERROR', (SELECT count(*) FROM dim_customer WHERE customer_sk <> 0 AND birthdate < DATE '1900-01-01')),
        (6, 'dim_customer', 'Future signup date', 'ERROR', (SELECT count(*) FROM dim_customer WHERE customer_sk <> 0 AND signup_date > DATE '2026-04-30')),
        (7, 'dim_customer', 'NULL country', 'WARNING', (SELECT count(*) FROM dim_customer WHERE customer_sk <> 0 AND country IS NULL)),
        (8, 'dim_customer', 'NULL first_name', 'WARNING', (SELECT count(*) FROM dim_customer WHERE customer_sk <> 0 AND first_name IS NULL)),
        (9, 'dim_product', 'Negative list price', 'ERROR', (SELECT count(*) FROM dim_product WHERE product_sk <> 0 AND list_price < 0)),
        (10, 'dim_product', 'Zero list price', 'WARNING', (SELECT count(*) FROM dim_product WHERE product_sk <> 0 AND list_price = 0)),
        (11, 'dim_product', 'Negative stock', 'ERROR', (SELECT count(*) FROM dim_product WHERE product_sk <> 0 AND stock < 0)),
        (12, 'dim_product', 'Duplicate SKUs', 'ERROR', (SELECT count(*) FROM (SELECT sku FROM dim_product WHERE product_sk <> 0 AND sku IS NOT NULL GROUP BY sku HAVING count(*) > 1))),
        (13, 'dim_product', 'NULL SKU', 'WARNING', (SELECT count(*) FROM dim_product WHERE product_sk <> 0 AND sku IS NULL)),
        (14, 'dim_product', 'NULL name', 'WARNING', (SELECT count(*) FROM dim_product WHERE product_sk <> 0 AND name IS NULL)),
        (15, 'fact_orders', 'Negative quantity', 'ERROR', (SELECT count(*) FROM fact_orders WHERE quantity < 0)),
        (16, 'fact_orders', 'Zero quantity', 'WARNING', (SELECT count(*) FROM fact_orders WHERE quantity = 0)),
        (17, 'fact_orders', 'Negative unit price', 'ERROR', (SELECT count(*) FROM fact_orders WHERE unit_price < 0)),
        (18, 'fact_orders', 'Unknown customer (orphaned FK)', 'ERROR', (SELECT count(*) FROM fact_orders WHERE customer_sk = 0)),
        (19, 'fact_orders', 'Unknown product (orphaned FK)', 'ERROR', (SELECT count(*) FROM fact_orders WHERE product_sk = 0)),
        (20, 'fact_orders', 'No date (NULL ordered_at)', 'WARNING', (SELECT count(*) FROM fact_orders WHERE date_sk = -1)),
        (21, 'fact_orders', 'Future order date', 'ERROR', (SELECT count(*) FROM fact_orders f JOIN dim_date d ON d.date_sk = f.date_sk WHERE d.full_date > DATE '2026-04-30')),
        (22, 'fact_orders', 'Price vs list price mismatch >$1', 'ERROR', (SELECT count(*) FROM fact_orders f JOIN dim_product p ON p.product_sk = f.product_sk
            WHERE f.product_sk <> 0 AND abs(f.unit_price - p.list_price) > 1)),
        (23, 'dim_date', 'Padded day_name (ETL defect)', 'WARNING', (SELECT count(*) FROM dim_date WHERE date_sk <> -1 AND day_name <> trim(day_name))),
        (24, 'dim_date', 'Padded month_name (ETL defect)', 'WARNING', (SELECT count(*) FROM dim_date WHERE date_sk <> -1 AND month_name <> trim(month_name)))
    ) t(rule_order, table_name, check_name, severity, affected)
) a
ORDER BY rule_order
