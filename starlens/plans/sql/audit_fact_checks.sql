-- The eight order-line checks, as of 2026-04-30.
SELECT * FROM (VALUES
    (15, 'fact_orders', 'Negative quantity', 'ERROR', (SELECT count(*) FROM fact_orders WHERE quantity < 0)),
    (16, 'fact_orders', 'Zero quantity', 'WARNING', (SELECT count(*) FROM fact_orders WHERE quantity = 0)),
    (17, 'fact_orders', 'Negative unit price', 'ERROR', (SELECT count(*) FROM fact_orders WHERE unit_price < 0)),
    (18, 'fact_orders', 'Unknown customer (orphaned FK)', 'ERROR', (SELECT count(*) FROM fact_orders WHERE customer_sk = 0)),
    (19, 'fact_orders', 'Unknown product (orphaned FK)', 'ERROR', (SELECT count(*) FROM fact_orders WHERE product_sk = 0)),
    (20, 'fact_orders', 'No date (NULL ordered_at)', 'WARNING', (SELECT count(*) FROM fact_orders WHERE date_sk = -1)),
    (21, 'fact_orders', 'Future order date', 'ERROR', (SELECT count(*) FROM fact_orders f JOIN dim_date d ON d.date_sk = f.date_sk WHERE d.full_date > DATE '2026-04-30')),
    (22, 'fact_orders', 'Price vs list price mismatch >$1', 'ERROR', (SELECT count(*) FROM fact_orders f JOIN dim_product p ON p.product_sk = f.product_sk
        WHERE f.product_sk <> 0 AND abs(f.unit_price - p.list_price) > 1))
) t(rule_order, table_name, check_name, severity, affected)
