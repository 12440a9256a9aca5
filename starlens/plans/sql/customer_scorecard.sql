-- Per real customer: activity, positive spend, band and the number of failed customer checks.
SELECT c.customer_sk, c.customer_id,
       coalesce(a.lines, 0) AS lines, coalesce(a.positive_lines, 0) AS positive_lines,
       CAST(coalesce(a.total_spent, 0) AS DECIMAL(38, 2)) AS total_spent,
       a.first_order, a.last_order,
       CASE WHEN coalesce(a.total_spent, 0) > 10000 THEN 'high' WHEN coalesce(a.total_spent, 0) > 0 THEN 'positive' ELSE 'none' END AS band,
       CAST((c.email IS NULL)::INT
          + coalesce((NOT regexp_full_match(c.email, '[A-Za-z0-9._%+\-]+@[A-Za-z0-9.\-]+\.[A-Za-z]{2,}'))::INT, 0)
          + coalesce((c.email IN (SELECT email FROM dim_customer WHERE customer_sk <> 0 AND email IS NOT NULL GROUP BY email HAVING count(*) > 1))::INT, 0)
          + coalesce((c.birthdate > DATE '2026-04-30')::INT, 0)
          + coalesce((c.birthdate < DATE '1900-01-01')::INT, 0)
          + coalesce((c.signup_date > DATE '2026-04-30')::INT, 0)
          + (c.country IS NULL)::INT + (c.first_name IS NULL)::INT AS INTEGER) AS failed_checks
FROM dim_customer c
LEFT JOIN (
    SELECT f.customer_sk, count(*) AS lines, count(*) FILTER (WHERE f.line_total > 0) AS positive_lines,
           sum(CASE WHEN f.line_total > 0 THEN f.line_total ELSE 0 END) AS total_spent,
           min(d.full_date) AS first_order, max(d.full_date) AS last_order
    FROM fact_orders f LEFT JOIN dim_date d ON d.date_sk = f.date_sk AND f.date_sk <> -1
    GROUP BY f.customer_sk
) a ON a.customer_sk = c.customer_sk
WHERE c.customer_sk <> 0
