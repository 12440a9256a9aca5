-- Real customers matching 'ka' in name or email, country exactly 'AU', with lines and positive spend.
SELECT c.customer_sk, c.customer_id, c.full_name, c.email, c.phone, c.country, c.signup_date,
       coalesce(a.orders, 0) AS orders, CAST(coalesce(a.total_spent, 0) AS DECIMAL(38, 2)) AS total_spent
FROM dim_customer c
LEFT JOIN (
    SELECT customer_sk, count(*) AS orders, sum(CASE WHEN line_total > 0 THEN line_total ELSE 0 END) AS total_spent
    FROM fact_orders GROUP BY customer_sk
) a ON a.customer_sk = c.customer_sk
WHERE c.customer_sk <> 0 AND (c.full_name ILIKE '%ka%' OR c.email ILIKE '%ka%') AND c.country = 'AU'
ORDER BY total_spent DESC, c.customer_sk
LIMIT 200
