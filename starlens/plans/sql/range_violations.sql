-- Impossible values per rule, as of 2026-04-30.
SELECT * FROM (VALUES
    ('src_customers', 'birthdate', 'too_old', (SELECT count(*) FROM src_customers WHERE birthdate < DATE '1900-01-01')),
    ('src_customers', 'birthdate', 'future', (SELECT count(*) FROM src_customers WHERE birthdate > DATE '2026-04-30')),
    ('src_customers', 'signup_date', 'future', (SELECT count(*) FROM src_customers WHERE signup_date > DATE '2026-04-30')),
    ('src_products', 'price', 'negative', (SELECT count(*) FROM src_products WHERE price < 0)),
    ('src_products', 'stock', 'negative', (SELECT count(*) FROM src_products WHERE stock < 0)),
    ('src_orders', 'quantity', 'negative', (SELECT count(*) FROM src_orders WHERE quantity < 0)),
    ('src_orders', 'unit_price', 'negative', (SELECT count(*) FROM src_orders WHERE unit_price < 0)),
    ('src_orders', 'ordered_at', 'future', (SELECT count(*) FROM src_orders WHERE CAST(ordered_at AS DATE) > DATE '2026-04-30'))
) t(table_name, column_name, rule, violations)
