-- Per star table: failing errors, failing warnings, passing checks and number of checks.
SELECT table_name,
       count(*) FILTER (WHERE severity = 'ERROR' AND affected > 0) AS failing_errors,
       count(*) FILTER (WHERE severity = 'WARNING' AND affected > 0) AS failing_warnings,
       count(*) FILTER (WHERE affected = 0) AS passes,
       count(*) AS checks
FROM (
    SELECT 'dim_customer' AS table_name, 'WARNING' AS severity, (SELECT count(*) FROM dim_customer WHERE customer_sk <> 0 AND email IS NULL) AS affected
    UNION ALL SELECT 'dim_customer', 'ERROR', (SELECT count(*) FROM dim_customer WHERE customer_sk <> 0 AND email IS NOT NULL
        AND NOT regexp_full_match(email, '[A-Za-z0-9._%+\-]+@[A-Za-z0-9.\-]+\.[A-Za-z]{2,}'))
    UNION ALL SELECT 'dim_customer', 'ERROR', (SELECT count(*) FROM (SELECT email FROM dim_customer WHERE customer_sk <> 0 AND email IS NOT NULL GROUP BY email HAVING count(*) > 1))
    UNION ALL SELECT 'dim_customer', 'ERROR', (SELECT count(*) FROM dim_customer WHERE customer_sk <> 0 AND birthdate > DATE '2026-04-30')
    UNION ALL SELECT 'dim_customer', 'ERROR', (SELECT count(*) FROM dim_customer WHERE customer_sk <> 0 AND birthdate < DATE '1900-01-01')
    UNION ALL SELECT 'dim_customer', 'ERROR', (SELECT count(*) FROM dim_customer WHERE customer_sk <> 0 AND signup_date > DATE '2026-04-30')
    UNION ALL SELECT 'dim_customer', 'WARNING', (SELECT count(*) FROM dim_customer WHERE customer_sk <> 0 AND country IS NULL)
    UNION ALL SELECT 'dim_customer', 'WARNING', (SELECT count(*) FROM dim_customer WHERE customer_sk <> 0 AND first_name IS NULL)
    UNION ALL SELECT 'dim_product', 'ERROR', (SELECT count(*) FROM dim_product WHERE product_sk <> 0 AND list_price < 0)
    UNION ALL SELECT 'dim_product', 'WARNING', (SELECT count(*) FROM dim_product WHERE product_sk <> 0 AND list_price = 0)
    UNION ALL SELECT 'dim_product', 'ERROR', (SELECT count(*) FROM dim_product WHERE product_sk <> 0 AND stock < 0)
    UNION ALL SELECT 'dim_product', 'ERROR', (SELECT count(*) FROM (SELECT sku FROM dim_product WHERE product_sk <> 0 AND sku IS NOT NULL GROUP BY sku HAVING count(*) > 1))
    UNION ALL SELECT 'dim_product', 'WARNING', (SELECT count(*) FROM dim_product WHERE product_sk <> 0 AND sku IS NULL)
    UNION ALL SELECT 'dim_product', 'WARNING', (SELECT count(*) FROM dim_product WHERE product_sk <> 0 AND name IS NULL)
    UNION ALL SELECT 'fact_orders', 'ERROR', (SELECT count(*) FROM fact_orders WHERE quantity < 0)
    UNION ALL SELECT 'fact_orders', 'WARNING', (SELECT count(*) FROM fact_orders WHERE quantity = 0)
    UNION ALL SELECT 'fact_orders', 'ERROR', (SELECT count(*) FROM fact_orders WHERE unit_price < 0)
    UNION ALL SELECT 'fact_orders', 'ERROR', (SELECT count(*) FROM fact_orders WHERE customer_sk = 0)
    UNION ALL SELECT 'fact_orders', 'ERROR', (SELECT count(*) FROM fact_orders WHERE product_sk = 0)
    UNION ALL SELECT 'fact_orders', 'WARNING', (SELECT count(*) FROM fact_orders WHERE date_sk = -1)
    UNION ALL SELECT 'fact_orders', 'ERROR', (SELECT count(*) FROM fact_orders WHERE date_sk > 20260430)
    UNION ALL SELECT 'fact_orders', 'ERROR', (SELECT count(*) FROM fact_orders f JOIN dim_product p ON p.product_sk = f.product_sk
        WHERE f.product_sk <> 0 AND abs(f.unit_price - p.list_price) > 1)
    UNION ALL SELECT 'dim_date', 'WARNING', (SELECT count(*) FROM dim_date WHERE date_sk <> -1 AND day_name <> trim(day_name))
    UNION ALL SELECT 'dim_date', 'WARNING', (SELECT count(*) FROM dim_date WHERE date_sk <> -1 AND month_name <> trim(month_name))
) checks
GROUP BY table_name
