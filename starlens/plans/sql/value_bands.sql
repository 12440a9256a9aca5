-- Spend band per real customer and line-total band per fact line.
SELECT 'customer' AS kind, c.customer_sk AS entity_id, CAST(coalesce(s.amount, 0) AS DECIMAL(38, 2)) AS amount,
       CASE WHEN coalesce(s.amount, 0) > 10000 THEN 'high' WHEN coalesce(s.amount, 0) > 0 THEN 'positive' ELSE 'none' END AS band
FROM dim_customer c
LEFT JOIN (SELECT customer_sk, sum(CASE WHEN line_total > 0 THEN line_total ELSE 0 END) AS amount FROM fact_orders GROUP BY customer_sk) s
    ON s.customer_sk = c.customer_sk
WHERE c.customer_sk <> 0
UNION ALL
SELECT 'line', order_id, CAST(line_total AS DECIMAL(38, 2)),
       CASE WHEN line_total < 0 THEN 'negative' WHEN line_total > 50000 THEN 'large' ELSE 'other' END
FROM fact_orders
