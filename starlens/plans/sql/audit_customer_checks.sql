-- The eight customer checks on real customers, as of 2026-04-30.
SELECT * FROM (VALUES
    (1, 'dim_customer', 'NULL email', 'WARNING', (SELECT count(*) FROM dim_customer WHERE customer_sk <> 0 AND email IS NULL)),
    (2, 'dim_customer', 'Bad email format', 'ERROR', (SELECT count(*) FROM dim_customer WHERE customer_sk <> 0 AND email IS NOT NULL
        AND NOT regexp_full_match(email, '[A-Za-z0-9._%+\-]+@[A-Za-z0-9.\-]+\.[A-Za-z]{2,}'))),
    (3, 'dim_customer', 'Duplicate emails', 'ERROR', (SELECT count(*) FROM (SELECT email FROM dim_customer WHERE customer_sk <> 0 AND email IS NOT NULL GROUP BY email HAVING count(*) > 1))),
    (4, 'dim_customer', 'Future birthdate', 'ERROR', (SELECT count(*) FROM dim_customer WHERE customer_sk <> 0 AND birthdate > DATE '2026-04-30')),
    (5, 'dim_customer', 'Birthdate before 1900', 'ERROR', (SELECT count(*) FROM dim_customer WHERE customer_sk <> 0 AND birthdate < DATE '1900-01-01')),
    (6, 'dim_customer', 'Future signup date', 'ERROR', (SELECT count(*) FROM dim_customer WHERE customer_sk <> 0 AND signup_date > DATE '2026-04-30')),
    (7, 'dim_customer', 'NULL country', 'WARNING', (SELECT count(*) FROM dim_customer WHERE customer_sk <> 0 AND country IS NULL)),
    (8, 'dim_customer', 'NULL first_name', 'WARNING', (SELECT count(*) FROM dim_customer WHERE customer_sk <> 0 AND first_name IS NULL))
) t(rule_order, table_name, check_name, severity, affected)
