-- Fact rows of the order lines after the feed, with snapshot dimension lookups.
SELECT m.id AS order_id, coalesce(c.customer_sk, 0) AS customer_sk, coalesce(p.product_sk, 0) AS product_sk,
       coalesce(CAST(strftime(m.ordered_at, '%Y%m%d') AS INTEGER), -1) AS date_sk,
       m.quantity, m.unit_price, CAST(m.quantity * m.unit_price AS DECIMAL(18, 2)) AS line_total
FROM (
    SELECT o.* FROM src_orders o WHERE o.id NOT IN (SELECT id FROM order_feed)
    UNION ALL
    SELECT id, customer_id, product_id, quantity, unit_price, ordered_at
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY feed_seq DESC) AS rn FROM order_feed)
    WHERE rn = 1 AND op <> 'delete'
) m
LEFT JOIN dim_customer c ON c.customer_id = m.customer_id
LEFT JOIN dim_product p ON p.product_id = m.product_id
