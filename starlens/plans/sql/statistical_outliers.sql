-- IQR fences from exact linearly interpolated quartiles, and the values outside them.
SELECT table_name, column_name, n AS "values", q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       (SELECT count(*) FROM (SELECT CAST(price AS DOUBLE) AS x FROM src_products WHERE table_name = 'src_products'
                              UNION ALL SELECT CAST(quantity AS DOUBLE) FROM src_orders WHERE column_name = 'quantity'
                              UNION ALL SELECT CAST(unit_price AS DOUBLE) FROM src_orders WHERE column_name = 'unit_price') v
        WHERE v.x < q1 - 1.5 * (q3 - q1) OR v.x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (
    SELECT 'src_products' AS table_name, 'price' AS column_name, count(price) AS n,
           quantile_cont(CAST(price AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(price AS DOUBLE), 0.75) AS q3 FROM src_products
    UNION ALL SELECT 'src_orders', 'quantity', count(quantity), quantile_cont(CAST(quantity AS DOUBLE), 0.25), quantile_cont(CAST(quantity AS DOUBLE), 0.75) FROM src_orders
    UNION ALL SELECT 'src_orders', 'unit_price', count(unit_price), quantile_cont(CAST(unit_price AS DOUBLE), 0.25), quantile_cont(CAST(unit_price AS DOUBLE), 0.75) FROM src_orders
) q
