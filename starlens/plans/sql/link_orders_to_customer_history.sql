-- Merged order lines with the highest customer version in force when they were placed.
WITH history AS (
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version,
       first_name, last_name, email, phone, birthdate, signup_date, country,
       valid_from, lead(valid_from) OVER w AS valid_to, lead(1) OVER w IS NULL AS is_current
FROM (
    SELECT *, lag(first_name) OVER p IS NOT DISTINCT FROM first_name
          AND lag(last_name) OVER p IS NOT DISTINCT FROM last_name
          AND lag(email) OVER p IS NOT DISTINCT FROM email
          AND lag(phone) OVER p IS NOT DISTINCT FROM phone
          AND lag(birthdate) OVER p IS NOT DISTINCT FROM birthdate
          AND lag(signup_date) OVER p IS NOT DISTINCT FROM signup_date
          AND lag(country) OVER p IS NOT DISTINCT FROM country AS same,
          row_number() OVER p AS pos
    FROM (
        SELECT id AS customer_id, first_name, last_name, email, phone, birthdate, signup_date, country,
               CAST(NULL AS TIMESTAMP) AS valid_from, CAST(NULL AS BIGINT) AS seq FROM src_customers
        UNION ALL
        SELECT DISTINCT id, first_name, last_name, email, phone, birthdate, signup_date, country, changed_at, change_seq
        FROM customer_updates
    ) s
    WINDOW p AS (PARTITION BY customer_id ORDER BY seq ASC NULLS FIRST)
) t
WHERE pos = 1 OR NOT same
WINDOW w AS (PARTITION BY customer_id ORDER BY seq ASC NULLS FIRST)
), lines AS (
SELECT o.* FROM src_orders o WHERE o.id NOT IN (SELECT id FROM order_feed)
UNION ALL
SELECT id, customer_id, product_id, quantity, unit_price, ordered_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY feed_seq DESC) AS rn FROM order_feed)
WHERE rn = 1 AND op <> 'delete'
), found AS (
    SELECT l.id, l.customer_id, l.quantity, l.unit_price,
           CASE WHEN count(h.version) = 0 THEN 0
                WHEN l.ordered_at IS NULL THEN max(h.version)
                ELSE coalesce(max(h.version) FILTER (WHERE h.valid_from IS NULL OR h.valid_from <= l.ordered_at), 1) END AS version
    FROM lines l LEFT JOIN history h ON h.customer_id = l.customer_id
    GROUP BY l.id, l.customer_id, l.quantity, l.unit_price, l.ordered_at
)
SELECT f.id AS order_id, f.customer_id, CAST(f.version AS INTEGER) AS version, h.country,
       CAST(f.quantity * f.unit_price AS DECIMAL(18, 2)) AS line_total
FROM found f LEFT JOIN history h ON h.customer_id = f.customer_id AND h.version = f.version
