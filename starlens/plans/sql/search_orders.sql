-- Lines matching 'kettle' in customer name, product name or SKU, dated 2026-01-01 to 2026-03-31.
SELECT f.order_id, c.full_name AS customer, c.country, p.name AS product, p.sku, p.category,
       d.full_date AS order_date, f.quantity, f.unit_price, f.line_total
FROM fact_orders f
LEFT JOIN dim_customer c ON c.customer_sk = f.customer_sk
LEFT JOIN dim_product p ON p.product_sk = f.product_sk
LEFT JOIN dim_date d ON d.date_sk = f.date_sk
WHERE (c.full_name ILIKE '%kettle%' OR p.name ILIKE '%kettle%' OR p.sku ILIKE '%kettle%')
  AND d.full_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
ORDER BY order_date DESC NULLS LAST, f.order_id
LIMIT 500
