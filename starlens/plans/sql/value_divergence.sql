-- Lines whose unit price differs from the list price by more than 1.00.
SELECT o.id, o.product_id, o.unit_price, p.price AS list_price, CAST(o.unit_price - p.price AS DECIMAL(11, 2)) AS difference
FROM src_orders o JOIN src_products p ON p.id = o.product_id
WHERE o.unit_price IS NOT NULL AND p.price IS NOT NULL AND abs(o.unit_price - p.price) > 1
