-- Per order day: on-time inserts, their positive revenue, and late inserts.
SELECT CAST(ordered_at AS DATE) AS order_date,
       count(*) FILTER (WHERE NOT late) AS lines,
       CAST(coalesce(sum(quantity * unit_price) FILTER (WHERE NOT late AND quantity * unit_price > 0), 0) AS DECIMAL(38, 2)) AS revenue,
       count(*) FILTER (WHERE late) AS late_lines
FROM (SELECT DISTINCT * FROM order_feed) f, LATERAL (SELECT f.arrived_at > f.ordered_at + INTERVAL 7 DAY AS late)
WHERE op = 'insert' AND ordered_at IS NOT NULL
GROUP BY 1
