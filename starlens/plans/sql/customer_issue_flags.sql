-- Per real customer, the customer checks its row fails, in rule order.
SELECT customer_sk, customer_id, list_filter([
    CASE WHEN email IS NULL THEN 'NULL email' END,
    CASE WHEN NOT regexp_full_match(email, '[A-Za-z0-9._%+\-]+@[A-Za-z0-9.\-]+\.[A-Za-z]{2,}') THEN 'Bad email format' END,
    CASE WHEN email IN (SELECT email FROM dim_customer WHERE customer_sk <> 0 AND email IS NOT NULL GROUP BY email HAVING count(*) > 1) THEN 'Duplicate emails' END,
    CASE WHEN birthdate > DATE '2026-04-30' THEN 'Future birthdate' END,
    CASE WHEN birthdate < DATE '1900-01-01' THEN 'Birthdate before 1900' END,
    CASE WHEN signup_date > DATE '2026-04-30' THEN 'Future signup date' END,
    CASE WHEN country IS NULL THEN 'NULL country' END,
    CASE WHEN first_name IS NULL THEN 'NULL first_name' END], lambda x: x IS NOT NULL) AS failed
FROM dim_customer WHERE customer_sk <> 0
