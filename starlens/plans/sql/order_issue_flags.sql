-- Issue badges per fact line.
SELECT f.order_id, list_filter([
    CASE WHEN f.quantity < 0 THEN 'NEG qty' END,
    CASE WHEN f.quantity = 0 THEN 'ZERO qty' END,
    CASE WHEN f.unit_price < 0 THEN 'NEG price' END,
    CASE WHEN c.full_name IS NULL OR regexp_full_match(c.full_name, '[\s\x{0B}\x{85}\p{Z}]*') THEN 'UNKNOWN cust' END,
    CASE WHEN f.date_sk = -1 THEN 'NO DATE' END], lambda x: x IS NOT NULL) AS flags
FROM fact_orders f JOIN dim_customer c ON c.customer_sk = f.customer_sk
