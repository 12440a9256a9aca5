-- Distinct raw countries of real customers in code-point order.
SELECT DISTINCT country FROM dim_customer WHERE customer_sk <> 0 AND country IS NOT NULL ORDER BY country
