-- Source against star counts, and Unknown-key lines against their causes.
SELECT check_name, source_value, star_value, source_value = star_value AS matches FROM (VALUES
    ('customers', (SELECT count(*) FROM src_customers), (SELECT count(*) - 1 FROM dim_customer)),
    ('products', (SELECT count(*) FROM src_products), (SELECT count(*) - 1 FROM dim_product)),
    ('order lines', (SELECT count(*) FROM src_orders), (SELECT count(*) FROM fact_orders)),
    ('unknown customer lines', (SELECT count(*) FROM src_orders o WHERE o.customer_id IS NULL
         OR NOT EXISTS (SELECT 1 FROM src_customers c WHERE c.id = o.customer_id)),
     (SELECT count(*) FROM fact_orders WHERE customer_sk = 0)),
    ('unknown product lines', (SELECT count(*) FROM src_orders o WHERE o.product_id IS NULL
         OR NOT EXISTS (SELECT 1 FROM src_products p WHERE p.id = o.product_id)),
     (SELECT count(*) FROM fact_orders WHERE product_sk = 0))
) t(check_name, source_value, star_value)
