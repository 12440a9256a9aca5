-- Real products matching 'steel' in name or SKU, category exactly 'Kitchen', with their line count.
SELECT p.product_sk, p.product_id, p.sku, p.name, p.category, p.list_price, p.stock, coalesce(a.orders, 0) AS orders
FROM dim_product p
LEFT JOIN (SELECT product_sk, count(*) AS orders FROM fact_orders GROUP BY product_sk) a ON a.product_sk = p.product_sk
WHERE p.product_sk <> 0 AND (p.name ILIKE '%steel%' OR p.sku ILIKE '%steel%') AND p.category = 'Kitchen'
ORDER BY orders DESC, p.product_sk
LIMIT 200
