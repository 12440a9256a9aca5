-- Positive lines broken down by every subset of month, country and category.
SELECT grouping(month) = 0 AS by_month, grouping(country) = 0 AS by_country, grouping(category) = 0 AS by_category,
       month, country, category, count(*) AS lines, CAST(sum(line_total) AS DECIMAL(38, 2)) AS revenue,
       count(DISTINCT CASE WHEN customer_sk <> 0 THEN customer_sk END) AS customers
FROM (
    SELECT CASE WHEN f.date_sk <> -1 THEN make_date(f.date_sk // 10000, f.date_sk // 100 % 100, 1) END AS month,
           c.country, p.category, f.line_total, f.customer_sk
    FROM fact_orders f JOIN dim_customer c ON f.customer_sk = c.customer_sk JOIN dim_product p ON f.product_sk = p.product_sk
    WHERE f.line_total > 0
) sales
GROUP BY CUBE (month, country, category)
HAVING count(*) > 0
