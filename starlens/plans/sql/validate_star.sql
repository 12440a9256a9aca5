-- Violating rows per key constraint of the star.
SELECT * FROM (VALUES
    ('pk_dim_date', (SELECT coalesce(sum(n), 0) FROM (SELECT date_sk, count(*) AS n FROM dim_date GROUP BY date_sk) WHERE date_sk IS NULL OR n > 1)),
    ('pk_dim_customer', (SELECT coalesce(sum(n), 0) FROM (SELECT customer_sk, count(*) AS n FROM dim_customer GROUP BY customer_sk) WHERE customer_sk IS NULL OR n > 1)),
    ('pk_dim_product', (SELECT coalesce(sum(n), 0) FROM (SELECT product_sk, count(*) AS n FROM dim_product GROUP BY product_sk) WHERE product_sk IS NULL OR n > 1)),
    ('pk_fact_orders', (SELECT coalesce(sum(n), 0) FROM (SELECT order_sk, count(*) AS n FROM fact_orders GROUP BY order_sk) WHERE order_sk IS NULL OR n > 1)),
    ('nn_fact_keys', (SELECT count(*) FROM fact_orders WHERE order_id IS NULL OR customer_sk IS NULL OR product_sk IS NULL OR date_sk IS NULL)),
    ('fk_customer', (SELECT count(*) FROM fact_orders f WHERE NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_sk = f.customer_sk))),
    ('fk_product', (SELECT count(*) FROM fact_orders f WHERE NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_sk = f.product_sk))),
    ('fk_date', (SELECT count(*) FROM fact_orders f WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_sk = f.date_sk)))
) t(constraint_name, violations)
