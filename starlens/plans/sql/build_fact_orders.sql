-- The order-line fact.
SELECT * FROM fact_orders
