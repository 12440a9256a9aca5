-- Fact defect counts per order month; undated lines under a NULL month.
SELECT CAST(CASE WHEN f.date_sk <> -1 THEN f.date_sk // 10000 END AS SMALLINT) AS year,
       CAST(CASE WHEN f.date_sk <> -1 THEN (f.date_sk // 100) % 100 END AS SMALLINT) AS month_number,
       count(*) AS lines,
       count(*) FILTER (WHERE f.quantity < 0) AS neg_qty,
       count(*) FILTER (WHERE f.quantity = 0) AS zero_qty,
       count(*) FILTER (WHERE f.unit_price < 0) AS neg_price,
       count(*) FILTER (WHERE f.customer_sk = 0) AS unknown_customer,
       count(*) FILTER (WHERE f.product_sk = 0) AS unknown_product,
       count(*) FILTER (WHERE f.product_sk <> 0 AND abs(f.unit_price - p.list_price) > 1) AS price_mismatch
FROM fact_orders f LEFT JOIN dim_product p ON p.product_sk = f.product_sk
GROUP BY 1, 2
