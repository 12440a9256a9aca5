-- The star built from src_customers, src_products and src_orders (clean profile),
-- as common table expressions for the reference queries in this folder.
WITH
dim_customer AS (
    SELECT row_number() OVER (ORDER BY id) AS customer_sk, id AS customer_id, first_name, last_name,
           nullif(concat_ws(' ',
               nullif(regexp_replace(first_name, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), ''),
               nullif(regexp_replace(last_name, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '')), '') AS full_name,
           email, phone, birthdate, signup_date, country
    FROM src_customers
    UNION ALL
    SELECT 0, NULL, NULL, NULL, 'Unknown', NULL, NULL, NULL, NULL, NULL
),
dim_product AS (
    SELECT row_number() OVER (ORDER BY id) AS product_sk, id AS product_id, sku, name, category,
           price AS list_price, stock
    FROM src_products
    UNION ALL
    SELECT 0, NULL, 'UNKNOWN', 'Unknown Product', 'Unknown', NULL, NULL
),
fact_orders AS (
    SELECT row_number() OVER (ORDER BY o.id) AS order_sk, o.id AS order_id,
           coalesce(c.customer_sk, 0) AS customer_sk, coalesce(p.product_sk, 0) AS product_sk,
           coalesce(CAST(strftime(o.ordered_at, '%Y%m%d') AS INTEGER), -1) AS date_sk,
           o.quantity, o.unit_price, CAST(o.quantity * o.unit_price AS DECIMAL(18, 2)) AS line_total
    FROM src_orders o
    LEFT JOIN dim_customer c ON o.customer_id = c.customer_id
    LEFT JOIN dim_product p ON o.product_id = p.product_id
),
dim_date AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_sk, CAST(d AS DATE) AS full_date,
           dayname(d) AS day_name, monthname(d) AS month_name
    FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2031-12-31', INTERVAL 1 DAY) t(d)
    UNION ALL
    SELECT -1, NULL, 'No Date', 'No Date'
)
