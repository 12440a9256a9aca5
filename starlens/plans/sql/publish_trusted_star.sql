-- Source rows that fail an ERROR check, with the labels of those checks in rule order.
WITH customers AS (
    SELECT id, list_filter([
        CASE WHEN NOT regexp_full_match(email, '[A-Za-z0-9._%+\-]+@[A-Za-z0-9.\-]+\.[A-Za-z]{2,}') THEN 'Bad email format' END,
        CASE WHEN email IN (SELECT email FROM src_customers GROUP BY email HAVING count(*) > 1) THEN 'Duplicate emails' END,
        CASE WHEN birthdate > DATE '2026-04-30' THEN 'Future birthdate' END,
        CASE WHEN birthdate < DATE '1900-01-01' THEN 'Birthdate before 1900' END,
        CASE WHEN signup_date > DATE '2026-04-30' THEN 'Future signup date' END], lambda x: x IS NOT NULL) AS reasons
    FROM src_customers
),
products AS (
    SELECT id, price, list_filter([
        CASE WHEN price < 0 THEN 'Negative list price' END,
        CASE WHEN stock < 0 THEN 'Negative stock' END,
        CASE WHEN sku IN (SELECT sku FROM src_products GROUP BY sku HAVING count(*) > 1) THEN 'Duplicate SKUs' END], lambda x: x IS NOT NULL) AS reasons
    FROM src_products
),
lines AS (
    SELECT o.id, list_filter([
        CASE WHEN o.quantity < 0 THEN 'Negative quantity' END,
        CASE WHEN o.unit_price < 0 THEN 'Negative unit price' END,
        CASE WHEN c.id IS NULL THEN 'Unknown customer (orphaned FK)' END,
        CASE WHEN p.id IS NULL THEN 'Unknown product (orphaned FK)' END,
        CASE WHEN CAST(o.ordered_at AS DATE) > DATE '2026-04-30' THEN 'Future order date' END,
        CASE WHEN abs(o.unit_price - p.price) > 1 THEN 'Price vs list price mismatch >$1' END], lambda x: x IS NOT NULL) AS reasons
    FROM src_orders o
    LEFT JOIN (SELECT id FROM customers WHERE len(reasons) = 0) c ON o.customer_id = c.id
    LEFT JOIN (SELECT id, price FROM products WHERE len(reasons) = 0) p ON o.product_id = p.id
)
SELECT 'src_customers' AS table_name, id, reasons FROM customers WHERE len(reasons) > 0
UNION ALL SELECT 'src_products', id, reasons FROM products WHERE len(reasons) > 0
UNION ALL SELECT 'src_orders', id, reasons FROM lines WHERE len(reasons) > 0
