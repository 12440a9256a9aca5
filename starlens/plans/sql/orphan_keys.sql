-- Non-NULL order-line keys without a parent row, with the lines carrying each.
SELECT 'customer_id' AS column_name, customer_id AS missing_key, count(*) AS lines
FROM src_orders o WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM src_customers c WHERE c.id = o.customer_id)
GROUP BY customer_id
UNION ALL
SELECT 'product_id', product_id, count(*)
FROM src_orders o WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM src_products p WHERE p.id = o.product_id)
GROUP BY product_id
