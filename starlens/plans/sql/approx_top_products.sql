-- The 20 products on the most lines (exact counts), ties by smaller product id.
SELECT CAST(row_number() OVER (ORDER BY lines DESC, product_id) AS INTEGER) AS rank, product_id, lines
FROM (SELECT product_id, count(*) AS lines FROM src_orders WHERE product_id IS NOT NULL GROUP BY product_id)
ORDER BY lines DESC, product_id
LIMIT 20
