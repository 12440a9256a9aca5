-- Row count of each published star table.
SELECT * FROM (VALUES
    ('dim_date', (SELECT count(*) FROM dim_date)),
    ('dim_customer', (SELECT count(*) FROM dim_customer)),
    ('dim_product', (SELECT count(*) FROM dim_product)),
    ('fact_orders', (SELECT count(*) FROM fact_orders))
) t(table_name, row_count)
