-- The calendar: one row per day of 2020-2031 plus the No Date member.
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_sk, CAST(d AS DATE) AS full_date,
       CAST(dayofweek(d) + 1 AS SMALLINT) AS day_of_week, dayname(d) AS day_name,
       CAST(day(d) AS SMALLINT) AS day_of_month, CAST(dayofyear(d) AS SMALLINT) AS day_of_year,
       CAST(weekofyear(d) AS SMALLINT) AS week_of_year, CAST(month(d) AS SMALLINT) AS month_number,
       monthname(d) AS month_name, CAST(quarter(d) AS SMALLINT) AS quarter, CAST(year(d) AS SMALLINT) AS year,
       dayofweek(d) IN (0, 6) AS is_weekend
FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2031-12-31', INTERVAL 1 DAY) t(d)
UNION ALL
SELECT -1, NULL, NULL, 'No Date', NULL, NULL, NULL, NULL, 'No Date', NULL, NULL, NULL
