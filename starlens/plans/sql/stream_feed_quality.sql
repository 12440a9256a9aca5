-- Per arrival day: inserts and updates, and those breaking each quality rule.
SELECT CAST(arrived_at AS DATE) AS arrival_date, count(*) AS changes,
       count(*) FILTER (WHERE quantity < 0) AS neg_qty,
       count(*) FILTER (WHERE quantity = 0) AS zero_qty,
       count(*) FILTER (WHERE unit_price < 0) AS neg_price,
       count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT id FROM src_customers)) AS unknown_customer,
       count(*) FILTER (WHERE ordered_at IS NULL) AS no_date,
       count(*) FILTER (WHERE ordered_at > arrived_at) AS future_date
FROM (SELECT DISTINCT * FROM order_feed) f
WHERE op IN ('insert', 'update')
GROUP BY 1
