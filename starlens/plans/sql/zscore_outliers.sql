-- Mean, sample standard deviation and values more than three deviations from the mean.
SELECT table_name, column_name, m AS mean, s AS stddev,
       (SELECT count(*) FROM (SELECT CAST(price AS DOUBLE) AS x FROM src_products WHERE table_name = 'src_products'
                              UNION ALL SELECT CAST(quantity AS DOUBLE) FROM src_orders WHERE column_name = 'quantity'
                              UNION ALL SELECT CAST(unit_price AS DOUBLE) FROM src_orders WHERE column_name = 'unit_price') v
        WHERE abs(v.x - m) > 3 * s) AS outliers
FROM (
    SELECT 'src_products' AS table_name, 'price' AS column_name, avg(CAST(price AS DOUBLE)) AS m, stddev_samp(CAST(price AS DOUBLE)) AS s FROM src_products
    UNION ALL SELECT 'src_orders', 'quantity', avg(CAST(quantity AS DOUBLE)), stddev_samp(CAST(quantity AS DOUBLE)) FROM src_orders
    UNION ALL SELECT 'src_orders', 'unit_price', avg(CAST(unit_price AS DOUBLE)), stddev_samp(CAST(unit_price AS DOUBLE)) FROM src_orders
) q
