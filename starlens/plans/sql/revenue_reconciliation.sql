-- Positive lines and revenue under each dashboard panel's filter.
SELECT * FROM (VALUES
    ('all lines', (SELECT count(*) FROM fact_orders WHERE line_total > 0), (SELECT CAST(coalesce(sum(line_total), 0) AS DECIMAL(38, 2)) FROM fact_orders WHERE line_total > 0)),
    ('known product', (SELECT count(*) FROM fact_orders WHERE line_total > 0 AND product_sk <> 0), (SELECT CAST(coalesce(sum(line_total), 0) AS DECIMAL(38, 2)) FROM fact_orders WHERE line_total > 0 AND product_sk <> 0)),
    ('dated in range', (SELECT count(*) FROM fact_orders WHERE line_total > 0 AND date_sk BETWEEN 20220101 AND 20260430), (SELECT CAST(coalesce(sum(line_total), 0) AS DECIMAL(38, 2)) FROM fact_orders WHERE line_total > 0 AND date_sk BETWEEN 20220101 AND 20260430)),
    ('known customer', (SELECT count(*) FROM fact_orders WHERE line_total > 0 AND customer_sk <> 0), (SELECT CAST(coalesce(sum(line_total), 0) AS DECIMAL(38, 2)) FROM fact_orders WHERE line_total > 0 AND customer_sk <> 0))
) t(scope, lines, revenue)
