-- The six product checks on real products.
SELECT * FROM (VALUES
    (9, 'dim_product', 'Negative list price', 'ERROR', (SELECT count(*) FROM dim_product WHERE product_sk <> 0 AND list_price < 0)),
    (10, 'dim_product', 'Zero list price', 'WARNING', (SELECT count(*) FROM dim_product WHERE product_sk <> 0 AND list_price = 0)),
    (11, 'dim_product', 'Negative stock', 'ERROR', (SELECT count(*) FROM dim_product WHERE product_sk <> 0 AND stock < 0)),
    (12, 'dim_product', 'Duplicate SKUs', 'ERROR', (SELECT count(*) FROM (SELECT sku FROM dim_product WHERE product_sk <> 0 AND sku IS NOT NULL GROUP BY sku HAVING count(*) > 1))),
    (13, 'dim_product', 'NULL SKU', 'WARNING', (SELECT count(*) FROM dim_product WHERE product_sk <> 0 AND sku IS NULL)),
    (14, 'dim_product', 'NULL name', 'WARNING', (SELECT count(*) FROM dim_product WHERE product_sk <> 0 AND name IS NULL))
) t(rule_order, table_name, check_name, severity, affected)
