-- Order lines after the feed: latest change per line wins, deletes remove the line.
SELECT o.* FROM src_orders o WHERE o.id NOT IN (SELECT id FROM order_feed)
UNION ALL
SELECT id, customer_id, product_id, quantity, unit_price, ordered_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY feed_seq DESC) AS rn FROM order_feed)
WHERE rn = 1 AND op <> 'delete'
