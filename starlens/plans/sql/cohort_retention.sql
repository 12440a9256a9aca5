WITH months AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', ordered_at) AS DATE) AS month
  FROM src_orders
  WHERE quantity * unit_price > 0
    AND CAST(ordered_at AS DATE) BETWEEN DATE '2022-01-01' AND DATE '2026-04-30'
    AND customer_id IN (SELECT id FROM src_customers)
), firsts AS (
  SELECT customer_id, min(month) AS cohort_month FROM months GROUP BY customer_id
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month
)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since,
       cohort_size, count(*) AS active, count(*) / cohort_size AS retention
FROM months JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
