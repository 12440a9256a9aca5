-- Distinct raw categories of real products in code-point order.
SELECT DISTINCT category FROM dim_product WHERE product_sk <> 0 AND category IS NOT NULL ORDER BY category
