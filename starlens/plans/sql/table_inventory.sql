-- Every column of the three source tables with its position, Spark SQL type name and the table's rows.
SELECT c.table_name, c.column_name, CAST(c.ordinal_position AS INTEGER) AS ordinal,
       CASE WHEN c.data_type = 'BIGINT' THEN 'bigint' WHEN c.data_type = 'INTEGER' THEN 'int'
            WHEN c.data_type = 'VARCHAR' THEN 'string' WHEN c.data_type = 'DATE' THEN 'date'
            WHEN c.data_type = 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(c.data_type) END AS data_type,
       CASE c.table_name WHEN 'src_customers' THEN (SELECT count(*) FROM src_customers)
                         WHEN 'src_products' THEN (SELECT count(*) FROM src_products)
                         ELSE (SELECT count(*) FROM src_orders) END AS row_count
FROM information_schema.columns c
WHERE c.table_name IN ('src_customers', 'src_products', 'src_orders')
